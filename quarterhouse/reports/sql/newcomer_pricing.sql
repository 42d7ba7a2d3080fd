-- Listings and mean prices with and without reviews, per snapshot and room type.
SELECT city, quarter_label, room_type,
       count(*) FILTER (NOT has_reviews) AS unreviewed_listings,
       mean(price) FILTER (NOT has_reviews) AS avg_price_unreviewed,
       count(*) FILTER (has_reviews) AS reviewed_listings,
       mean(price) FILTER (has_reviews) AS avg_price_reviewed
FROM silver_listings
GROUP BY ALL
