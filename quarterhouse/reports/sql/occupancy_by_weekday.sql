-- Occupancy by the weekday of the night.
SELECT city, quarter_label, dayname(date) AS day_of_week, count(*) AS total_listing_days,
       count(*) FILTER (NOT available) AS booked_days,
       booked_days / total_listing_days AS occupancy_rate
FROM silver_calendar
WHERE has_valid_availability AND date IS NOT NULL
GROUP BY city, quarter_label, day_of_week
