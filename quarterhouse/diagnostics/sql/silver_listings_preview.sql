-- The first ten silver listings in key order.
SELECT * FROM silver_listings ORDER BY city, quarter_label, listing_id NULLS LAST LIMIT 10
