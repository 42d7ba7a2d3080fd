-- Each listing's silver row of its own greatest quarter.
SELECT *
FROM silver_listings
QUALIFY quarter_label = max(quarter_label) OVER (PARTITION BY listing_id, city)
