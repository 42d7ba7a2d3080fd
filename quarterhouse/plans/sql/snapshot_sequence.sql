-- Each snapshot of the listings with its city's previous quarter.
SELECT city, quarter_label,
       lag(quarter_label) OVER (PARTITION BY city ORDER BY quarter_label) AS previous_quarter
FROM silver_listings
GROUP BY city, quarter_label
