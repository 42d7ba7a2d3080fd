-- Every closed host version beside the host's last one.
SELECT host_id, city, effective_start_quarter AS earlier_effective_start_quarter,
       host_is_superhost AS earlier_host_is_superhost,
       host_listings_count AS earlier_host_listings_count,
       first(effective_start_quarter) OVER newest_first AS later_effective_start_quarter,
       first(host_is_superhost) OVER newest_first AS later_host_is_superhost,
       first(host_listings_count) OVER newest_first AS later_host_listings_count
FROM dim_host
WINDOW newest_first AS (PARTITION BY host_id, city ORDER BY effective_start_quarter DESC)
QUALIFY NOT is_current
