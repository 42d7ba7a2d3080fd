-- Each room type's fraction of its neighbourhood in a snapshot.
SELECT *, listing_count / sum(listing_count) OVER (
    PARTITION BY city, neighbourhood_name, quarter_label
) AS pct_of_neighbourhood_listings
FROM (
    SELECT city, neighbourhood_name, quarter_label, room_type, count(*) AS listing_count
    FROM fact_listing_snapshot
    WHERE neighbourhood_name IS NOT NULL
    GROUP BY ALL
)
