-- The reviewed listings ranked up to ten by their reviews in each snapshot.
SELECT listing_id, city, quarter_label, number_of_reviews,
       (rank() OVER (PARTITION BY city, quarter_label ORDER BY number_of_reviews DESC))::INTEGER
           AS rnk
FROM silver_listings
WHERE number_of_reviews > 0
QUALIFY rnk <= 10
