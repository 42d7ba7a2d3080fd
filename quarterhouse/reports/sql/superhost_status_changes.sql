-- Host versions whose known status is not that of the host's last version.
SELECT host_id, city, host_is_superhost AS previous_status,
       first(host_is_superhost) OVER newest_first AS current_status,
       effective_start_quarter AS previous_status_as_of,
       first(effective_start_quarter) OVER newest_first AS current_status_as_of,
       if(host_is_superhost, 'LOST_SUPERHOST', 'GAINED_SUPERHOST') AS change_type
FROM dim_host
WHERE host_id IS NOT NULL
WINDOW newest_first AS (PARTITION BY host_id, city ORDER BY effective_start_quarter DESC)
QUALIFY previous_status <> current_status
