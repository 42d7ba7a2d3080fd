-- Price moves of the listings priced in two consecutive snapshots.
SELECT step.*, count(*) AS matched_listings,
       count(*) FILTER (later.price > earlier.price) AS raised_listings,
       count(*) FILTER (later.price < earlier.price) AS lowered_listings,
       median(later.price / earlier.price) AS median_price_ratio
FROM snapshot_sequence AS step
JOIN silver_listings AS later USING (city, quarter_label)
JOIN silver_listings AS earlier
    ON earlier.city = step.city AND earlier.quarter_label = previous_quarter
   AND earlier.listing_id = later.listing_id
WHERE earlier.price > 0 AND later.price > 0
GROUP BY ALL
