-- Summed prices over summed guest places, per snapshot and room type.
SELECT city, quarter_label, room_type, sum(accommodates)::BIGINT AS guest_places,
       sum(price) / guest_places AS price_per_guest
FROM silver_listings
WHERE price > 0 AND accommodates > 0
GROUP BY city, quarter_label, room_type
