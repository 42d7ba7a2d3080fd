-- Listing figures by the status of the host version valid in the snapshot's quarter.
SELECT listing.city, quarter_label, version.host_is_superhost, count(*) AS listing_count,
       mean(price) AS avg_price, mean(review_scores_rating) AS avg_review_score,
       coalesce(sum(days), 0)::BIGINT AS total_listing_days,
       sum(booked) / nullif(sum(days), 0) AS occupancy_rate
FROM silver_listings AS listing
LEFT JOIN listing_days USING (listing_id, city, quarter_label)
LEFT JOIN dim_host AS version
    ON version.host_id = listing.host_id AND version.city = listing.city
   AND effective_start_quarter <= quarter_label
   AND (is_current OR quarter_label < effective_end_quarter)
GROUP BY 1, 2, 3
