-- Listings with and without reviews.
SELECT city, quarter_label, has_reviews, count(*) AS row_count FROM silver_listings GROUP BY ALL
