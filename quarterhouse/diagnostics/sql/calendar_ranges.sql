-- The range of dates of each calendar snapshot.
SELECT city, quarter_label, min(date) AS least, max(date) AS greatest
FROM silver_calendar GROUP BY ALL
