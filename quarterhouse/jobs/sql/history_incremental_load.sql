-- What merging each quarter does to each history, read off the finished histories.
WITH entities AS (
    SELECT 'dim_host' AS dimension, quarter_label, count(*) AS snapshot_entities
    FROM host_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'dim_listing', quarter_label, count(*) FROM fact_listing_snapshot GROUP BY ALL
), versions AS (
    SELECT 'dim_host' AS dimension, effective_start_quarter AS opened,
           effective_end_quarter AS closed,
           host_id IS NULL OR opened = min(opened) OVER (PARTITION BY host_id, city) AS is_first
    FROM dim_host
    UNION ALL
    SELECT 'dim_listing', effective_start_quarter AS opened, effective_end_quarter,
           listing_id IS NULL OR opened = min(opened) OVER (PARTITION BY listing_id, city)
    FROM dim_listing
)
SELECT dimension, quarter_label, snapshot_entities,
       count(*) FILTER (opened = quarter_label AND is_first) AS new_entities,
       count(*) FILTER (closed = quarter_label) AS changed_entities,
       count(*) FILTER (opened = quarter_label) AS inserted_rows,
       count(*) FILTER (opened <= quarter_label) AS total_versions
FROM entities JOIN versions USING (dimension)
GROUP BY dimension, quarter_label, snapshot_entities
