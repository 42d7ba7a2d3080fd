-- Listing history: walk through each listing's snapshots, carrying the stored version along.
WITH RECURSIVE numbered AS (
    SELECT listing_id, city, quarter_label, neighbourhood_key, neighbourhood_name, room_type,
           accommodates, bedrooms,
           CASE WHEN listing_id IS NULL THEN 1
                ELSE row_number() OVER (PARTITION BY listing_id, city ORDER BY quarter_label)
           END AS step
    FROM fact_listing_snapshot
), walk AS (
    SELECT step, numbered AS stored FROM numbered WHERE step = 1
    UNION ALL
    SELECT arrived.step,
           CASE WHEN arrived.neighbourhood_key <> stored.neighbourhood_key
                  OR arrived.room_type <> stored.room_type
                  OR arrived.accommodates <> stored.accommodates
                  OR arrived.bedrooms <> stored.bedrooms
                THEN arrived ELSE stored END
    FROM walk
    JOIN numbered AS arrived
        ON arrived.listing_id = stored.listing_id AND arrived.city = stored.city
       AND arrived.step = walk.step + 1
)
SELECT listing_id, city, neighbourhood_key, room_type, accommodates, bedrooms,
       quarter_label AS effective_start_quarter,
       CASE WHEN listing_id IS NOT NULL
            THEN lead(quarter_label) OVER (PARTITION BY listing_id, city ORDER BY quarter_label)
       END AS effective_end_quarter,
       effective_end_quarter IS NULL AS is_current, neighbourhood_name
FROM (SELECT DISTINCT stored.* FROM walk)
