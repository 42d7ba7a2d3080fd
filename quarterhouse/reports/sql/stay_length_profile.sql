-- Listings, days and occupancy per band of minimum stay.
SELECT city, quarter_label,
       CASE WHEN minimum_nights IS NULL OR minimum_nights < 1 OR has_nights_anomaly THEN 'INVALID'
            WHEN minimum_nights = 1 THEN '1'
            WHEN minimum_nights <= 6 THEN '2-6'
            WHEN minimum_nights <= 29 THEN '7-29'
            ELSE '30+' END AS stay_band,
       count(DISTINCT listing_id) AS listing_count, count(*) AS total_listing_days,
       count(*) FILTER (NOT available) AS booked_days,
       booked_days / total_listing_days AS occupancy_rate
FROM fact_calendar_availability
WHERE has_valid_availability
GROUP BY city, quarter_label, stay_band
