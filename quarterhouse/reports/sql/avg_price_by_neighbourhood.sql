-- Mean prices of the priced listings in each known neighbourhood.
SELECT city, neighbourhood_name, quarter_label, count(price) AS listing_count,
       mean(price) AS avg_price,
       mean(price) FILTER (room_type = 'Entire place') AS avg_price_entire_place,
       mean(price) FILTER (room_type = 'Private room') AS avg_price_private_room
FROM fact_listing_snapshot
WHERE neighbourhood_name IS NOT NULL
GROUP BY ALL
HAVING listing_count > 0
