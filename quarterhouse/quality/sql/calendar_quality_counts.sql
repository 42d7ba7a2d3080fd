-- Faulty delivered calendar rows, per snapshot and overall.
SELECT city, quarter_label, count(*) AS total_rows,
       count(*) FILTER (minimum_nights > maximum_nights) AS nights_anomaly_rows,
       count(*) - count(available) AS invalid_availability_rows,
       count(*) - count(date) AS null_date_rows
FROM parsed_calendar
GROUP BY GROUPING SETS ((city, quarter_label), ())
