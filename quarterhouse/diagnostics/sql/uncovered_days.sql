-- Days inside a snapshot's range without any row.
SELECT city, quarter_label, unnest(generate_series(least, greatest, INTERVAL 1 DAY))::DATE AS date
FROM calendar_ranges
EXCEPT SELECT city, quarter_label, date FROM silver_calendar
