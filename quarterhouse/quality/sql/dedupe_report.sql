-- Repeated and conflicting keys of both datasets.
WITH keys AS (
    SELECT 'listings' AS dataset, count(*) AS copies, count(DISTINCT typed) AS variants
    FROM (SELECT * EXCLUDE (_ingested_at, delivered) FROM parsed_listings) AS typed
    GROUP BY listing_id, city, quarter_label
    UNION ALL
    SELECT 'calendar', count(*), count(DISTINCT typed)
    FROM (SELECT * EXCLUDE (_ingested_at, delivered) FROM parsed_calendar) AS typed
    GROUP BY listing_id, date, city, quarter_label
)
SELECT dataset, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(copies) AS rows_after,
       rows_before - rows_after AS rows_removed, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM (VALUES ('listings'), ('calendar')) AS datasets (dataset) LEFT JOIN keys USING (dataset)
GROUP BY dataset
