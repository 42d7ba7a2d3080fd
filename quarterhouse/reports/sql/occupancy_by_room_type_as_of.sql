-- Occupancy by the room type of the listing version valid in the snapshot's quarter.
SELECT city, quarter_label, room_type, count(*) AS total_listing_days,
       count(*) FILTER (NOT available) AS booked_days,
       booked_days / total_listing_days AS occupancy_rate
FROM fact_calendar_availability JOIN dim_listing USING (listing_id, city)
WHERE has_valid_availability AND effective_start_quarter <= quarter_label
  AND (is_current OR quarter_label < effective_end_quarter)
GROUP BY city, quarter_label, room_type
