-- The hosts ranked up to ten by booked nights in each snapshot.
SELECT city, quarter_label, host_id, count(*) AS booked_nights,
       count(DISTINCT listing_id) AS booked_listings, sum(price) AS booked_value,
       (rank() OVER (PARTITION BY city, quarter_label ORDER BY booked_nights DESC))::INTEGER AS rnk
FROM silver_calendar JOIN silver_listings USING (listing_id, city, quarter_label)
WHERE NOT available AND host_id IS NOT NULL
GROUP BY city, quarter_label, host_id
QUALIFY rnk <= 10
