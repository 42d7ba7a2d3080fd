-- Each host's greatest row per city among the listings' latest rows.
SELECT host_id, host_since_date, host_is_superhost, host_listings_count, city, quarter_label,
       true AS is_current
FROM latest_listings
QUALIFY row_number() OVER (
    PARTITION BY host_id, city
    ORDER BY quarter_label DESC, host_since_date DESC NULLS LAST,
             host_is_superhost DESC NULLS LAST, host_listings_count DESC NULLS LAST
) = 1
