-- Hosts with more than one status or listing count in a snapshot.
SELECT conflicts.*, host_is_superhost AS chosen_is_superhost,
       host_listings_count AS chosen_listings_count
FROM (
    SELECT host_id, city, quarter_label, count(*) AS listing_count,
           count(DISTINCT host_is_superhost) AS status_values,
           count(DISTINCT host_listings_count) AS count_values
    FROM silver_listings
    GROUP BY ALL
    HAVING status_values > 1 OR count_values > 1
) AS conflicts
JOIN host_snapshots USING (host_id, city, quarter_label)
