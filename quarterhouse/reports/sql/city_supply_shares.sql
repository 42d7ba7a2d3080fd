-- Each city's fraction of a quarter's listings.
SELECT city, quarter_label, total_listings AS listing_count,
       total_listings / sum(total_listings) OVER (PARTITION BY quarter_label) AS supply_share
FROM city_comparison_summary
