-- Host snapshots that are not the same as the version valid in their quarter.
SELECT host_id, city, quarter_label, effective_start_quarter,
       seen.host_is_superhost AS snapshot_is_superhost,
       kept.host_is_superhost AS history_is_superhost,
       seen.host_listings_count AS snapshot_listings_count,
       kept.host_listings_count AS history_listings_count
FROM host_snapshots AS seen JOIN dim_host AS kept USING (host_id, city)
WHERE effective_start_quarter <= quarter_label
  AND (is_current OR quarter_label < effective_end_quarter)
  AND (snapshot_is_superhost IS DISTINCT FROM history_is_superhost
       OR snapshot_listings_count IS DISTINCT FROM history_listings_count)
