-- Delivered calendar rows per day.
SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, count(*) AS row_count
FROM parsed_calendar GROUP BY ALL
