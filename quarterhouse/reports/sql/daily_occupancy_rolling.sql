-- Each snapshot's occupancy on every day of its range, and over the trailing week.
WITH used AS (
    SELECT * FROM silver_calendar WHERE date IS NOT NULL AND available IS NOT NULL
), spine AS (
    SELECT city, quarter_label,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM used GROUP BY city, quarter_label
), daily AS (
    SELECT city, quarter_label, date, count(available) AS total_listing_days,
           count(*) FILTER (NOT available) AS booked_days
    FROM spine LEFT JOIN used USING (city, quarter_label, date)
    GROUP BY ALL
)
SELECT *, booked_days / nullif(total_listing_days, 0) AS occupancy_rate,
       sum(booked_days) OVER last_week / nullif(sum(total_listing_days) OVER last_week, 0)
           AS occupancy_rate_7d
FROM daily
WINDOW last_week AS (PARTITION BY city, quarter_label ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
