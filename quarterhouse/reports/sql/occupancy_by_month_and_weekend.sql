-- Occupancy by month of stay, weekends apart.
SELECT city, quarter_label, year, month, is_weekend, count(*) AS total_listing_days,
       count(*) FILTER (NOT available) AS booked_days,
       booked_days / total_listing_days AS occupancy_rate
FROM fact_calendar_availability JOIN dim_date USING (date_key)
WHERE has_valid_availability
GROUP BY city, quarter_label, year, month, is_weekend
