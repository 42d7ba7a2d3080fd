-- Rows per gold table and city.
SELECT table_name, city, count(*) AS row_count
FROM (
    SELECT 'dim_date' AS table_name, NULL::VARCHAR AS city FROM dim_date
    UNION ALL SELECT 'dim_neighbourhood', city FROM dim_neighbourhood
    UNION ALL SELECT 'fact_listing_snapshot', city FROM fact_listing_snapshot
    UNION ALL SELECT 'fact_calendar_availability', city FROM fact_calendar_availability
    UNION ALL SELECT 'dim_listing_current', city FROM dim_listing_current
    UNION ALL SELECT 'dim_host_current', city FROM dim_host_current
)
GROUP BY ALL
