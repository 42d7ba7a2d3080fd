-- Host history in which every snapshot that is not the same as the one before opens a version.
WITH openers AS (
    SELECT * FROM host_snapshots
    WINDOW host AS (PARTITION BY host_id, city ORDER BY quarter_label)
    QUALIFY host_id IS NULL OR row_number() OVER host = 1
         OR host_is_superhost IS DISTINCT FROM lag(host_is_superhost) OVER host
         OR host_listings_count IS DISTINCT FROM lag(host_listings_count) OVER host
)
SELECT * EXCLUDE (quarter_label), quarter_label AS effective_start_quarter,
       CASE WHEN host_id IS NOT NULL
            THEN lead(quarter_label) OVER (PARTITION BY host_id, city ORDER BY quarter_label)
       END AS effective_end_quarter,
       effective_end_quarter IS NULL AS is_current
FROM openers
