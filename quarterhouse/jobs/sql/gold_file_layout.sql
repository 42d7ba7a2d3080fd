-- What the footers of each compacted partition must say, worked out from its rows.
SELECT *, 0::BIGINT AS overlapping_files, true AS is_tidy
FROM (
    SELECT 'fact_calendar_availability' AS table_name, city, quarter_label, count(*) AS row_count,
           min(listing_id) AS least_key, max(listing_id) AS greatest_key
    FROM fact_calendar_availability GROUP BY ALL
    UNION ALL
    SELECT 'fact_listing_snapshot', city, NULL, count(*),
           min(neighbourhood_key)::VARCHAR, max(neighbourhood_key)::VARCHAR
    FROM fact_listing_snapshot GROUP BY ALL
    UNION ALL
    SELECT 'dim_listing', NULL, NULL, count(*), min(listing_id), max(listing_id) FROM dim_listing
)
WHERE row_count > 0
