-- Host history: walk through each host's snapshots, carrying the stored version along.
WITH RECURSIVE numbered AS (
    SELECT *, CASE WHEN host_id IS NULL THEN 1
                   ELSE row_number() OVER (PARTITION BY host_id, city ORDER BY quarter_label)
              END AS step
    FROM host_snapshots
), walk AS (
    SELECT step, numbered AS stored FROM numbered WHERE step = 1
    UNION ALL
    SELECT arrived.step,
           CASE WHEN arrived.host_is_superhost <> stored.host_is_superhost
                  OR arrived.host_listings_count <> stored.host_listings_count
                THEN arrived ELSE stored END
    FROM walk
    JOIN numbered AS arrived
        ON arrived.host_id = stored.host_id AND arrived.city = stored.city
       AND arrived.step = walk.step + 1
)
SELECT host_id, city, host_is_superhost, host_listings_count,
       quarter_label AS effective_start_quarter,
       CASE WHEN host_id IS NOT NULL
            THEN lead(quarter_label) OVER (PARTITION BY host_id, city ORDER BY quarter_label)
       END AS effective_end_quarter,
       effective_end_quarter IS NULL AS is_current
FROM (SELECT DISTINCT stored.* FROM walk)
