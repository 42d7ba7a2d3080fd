-- What each partition of the compacted tables must hold, however many files it takes.
SELECT table_name, city, quarter_label, count(*) AS row_count,
       count(DISTINCT lookup) AS distinct_keys, count(*) - count(lookup) AS null_key_rows,
       0::BIGINT AS changed_rows, 0::BIGINT AS overlapping_files
FROM (
    SELECT 'fact_calendar_availability' AS table_name, city, quarter_label, listing_id AS lookup
    FROM fact_calendar_availability
    UNION ALL
    SELECT 'fact_listing_snapshot', city, NULL, neighbourhood_key::VARCHAR
    FROM fact_listing_snapshot
    UNION ALL
    SELECT 'dim_listing', NULL, NULL, listing_id FROM dim_listing
)
GROUP BY table_name, city, quarter_label
