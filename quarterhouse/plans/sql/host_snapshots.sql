-- The greatest status and listing count that one of a host's rows holds in a snapshot.
SELECT host_id, city, quarter_label, host_is_superhost, host_listings_count
FROM silver_listings
QUALIFY row_number() OVER (
    PARTITION BY host_id, city, quarter_label
    ORDER BY host_is_superhost DESC NULLS LAST, host_listings_count DESC NULLS LAST
) = 1
