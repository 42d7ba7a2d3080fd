-- The booked fraction of the valid days of each known neighbourhood's listings.
SELECT city, neighbourhood_name, quarter_label, count(*) AS total_listing_days,
       count(*) FILTER (NOT available) AS booked_days,
       booked_days / total_listing_days AS occupancy_rate
FROM fact_calendar_availability JOIN fact_listing_snapshot USING (listing_id, city, quarter_label)
WHERE has_valid_availability AND neighbourhood_name IS NOT NULL
GROUP BY city, neighbourhood_name, quarter_label
