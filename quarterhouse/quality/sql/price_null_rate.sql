-- Delivered listing rows without a readable price, per snapshot and overall.
SELECT city, quarter_label, count(*) - count(price) AS null_price_rows, count(*) AS total_rows,
       100 * null_price_rows / nullif(total_rows, 0) AS null_price_percent
FROM parsed_listings
GROUP BY GROUPING SETS ((city, quarter_label), ())
