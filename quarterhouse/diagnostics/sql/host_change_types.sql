-- Version pairs per city and kind of change.
SELECT city,
       CASE later_host_is_superhost::INTEGER - earlier_host_is_superhost::INTEGER
           WHEN 1 THEN 'GAINED_SUPERHOST' WHEN -1 THEN 'LOST_SUPERHOST' ELSE 'OTHER_CHANGE'
       END AS change_type,
       count(*) AS row_count
FROM host_version_pairs GROUP BY ALL
