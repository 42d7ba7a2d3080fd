-- Market figures per quarter, with each listing counted once at each of three levels.
SELECT area_level, CASE WHEN area_level <> 'ALL' THEN city END AS city,
       CASE WHEN area_level = 'NEIGHBOURHOOD' THEN neighbourhood_name END AS neighbourhood_name,
       quarter_label, count(*) AS listing_count, count(DISTINCT host_id) AS host_count,
       mean(price) FILTER (area_level <> 'ALL') AS avg_price,
       count(*) FILTER (room_type = 'Entire place') / count(*) AS entire_place_share,
       coalesce(sum(days), 0)::BIGINT AS total_listing_days,
       sum(booked) / nullif(sum(days), 0) AS occupancy_rate
FROM (
    SELECT *, unnest(['ALL', 'CITY', 'NEIGHBOURHOOD']) AS area_level
    FROM fact_listing_snapshot LEFT JOIN listing_days USING (listing_id, city, quarter_label)
)
GROUP BY 1, 2, 3, 4
