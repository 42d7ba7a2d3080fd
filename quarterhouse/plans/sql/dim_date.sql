-- Every day of the calendar's range.
SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day, dayname(date) AS day_of_week,
       isodow(date) >= 6 AS is_weekend, quarter(date)::INTEGER AS quarter
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM silver_calendar
)
