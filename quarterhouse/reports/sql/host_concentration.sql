-- Concentration of each snapshot's listings among its hosts.
WITH hosts AS (
    SELECT city, quarter_label, host_id, count(*) AS size,
           size / sum(count(*)) OVER (PARTITION BY city, quarter_label) AS share
    FROM silver_listings
    WHERE host_id IS NOT NULL
    GROUP BY city, quarter_label, host_id
)
SELECT city, quarter_label, sum(size)::BIGINT AS listing_count, count(*) AS host_count,
       coalesce(sum(size) FILTER (size >= 2), 0) / listing_count AS multi_listing_share,
       first(host_id ORDER BY size DESC, host_id) AS top_host_id, max(share) AS top_host_share,
       sum(size * size) / (listing_count * listing_count) AS concentration_index
FROM hosts
GROUP BY city, quarter_label
