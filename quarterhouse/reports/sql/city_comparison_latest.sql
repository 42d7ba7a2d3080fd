-- Each city's last summary against the one before it.
SELECT latest.* EXCLUDE (superhost_count), earlier.quarter_label AS previous_quarter,
       latest.total_listings / earlier.total_listings AS listings_ratio,
       latest.avg_price / nullif(earlier.avg_price, 0) AS price_ratio
FROM city_comparison_summary AS latest
LEFT JOIN city_comparison_summary AS earlier
    ON earlier.city = latest.city AND earlier.quarter_label < latest.quarter_label
QUALIFY row_number() OVER (
    PARTITION BY latest.city ORDER BY latest.quarter_label DESC, earlier.quarter_label DESC
) = 1
