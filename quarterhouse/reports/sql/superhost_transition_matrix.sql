-- Hosts per move between two neighbouring snapshots of a city.
WITH moves AS (
    SELECT step.city, previous_quarter AS from_quarter, step.quarter_label AS to_quarter,
           coalesce(max(state) FILTER (host.quarter_label = previous_quarter), 'ABSENT')
               AS from_state,
           coalesce(max(state) FILTER (host.quarter_label = step.quarter_label), 'ABSENT')
               AS to_state
    FROM snapshot_sequence AS step
    JOIN (
        SELECT *, CASE host_is_superhost WHEN true THEN 'SUPERHOST' WHEN false THEN 'REGULAR'
                       ELSE 'UNKNOWN' END AS state
        FROM host_snapshots
    ) AS host
        ON host.city = step.city AND host.quarter_label IN (previous_quarter, step.quarter_label)
    WHERE host_id IS NOT NULL AND previous_quarter IS NOT NULL
    GROUP BY 1, 2, 3, host_id
)
SELECT *, host_count / sum(host_count) OVER (PARTITION BY city, from_quarter, from_state) AS share
FROM (SELECT *, count(*) AS host_count FROM moves GROUP BY ALL)
