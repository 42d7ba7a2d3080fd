-- Prices more than 1.5 spreads outside the quartiles of their snapshot and room type.
WITH ranked AS (
    SELECT listing_id, city, quarter_label, room_type, price, count(*) OVER peers AS group_size,
           row_number() OVER (peers ORDER BY price) AS place
    FROM silver_listings
    WHERE price IS NOT NULL
    WINDOW peers AS (PARTITION BY city, quarter_label, room_type)
), fenced AS (
    SELECT * EXCLUDE (group_size, place),
           max(price) FILTER (place = (group_size + 3) // 4) OVER peers AS lower_quartile,
           max(price) FILTER (place = (3 * group_size + 3) // 4) OVER peers AS upper_quartile,
           group_size
    FROM ranked
    WINDOW peers AS (PARTITION BY city, quarter_label, room_type)
)
SELECT *, CASE WHEN price < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'LOW'
               WHEN price > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'HIGH'
          END AS direction
FROM fenced
WHERE direction IS NOT NULL
