-- Silver listings without an id or with an impossible value.
SELECT listing_id, city, quarter_label, host_id, price, accommodates, review_scores_rating
FROM silver_listings
WHERE listing_id IS NULL OR host_id IS NULL OR price <= 0 OR accommodates <= 0
   OR review_scores_rating NOT BETWEEN 0 AND 5
