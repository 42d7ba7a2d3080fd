-- Every listing of a city held against each of the city's snapshots.
WITH lives AS (
    SELECT city, list(quarter_label) AS seen_in
    FROM silver_listings WHERE listing_id IS NOT NULL GROUP BY listing_id, city
), states AS (
    SELECT city, quarter_label, previous_quarter, list_min(seen_in) AS first_seen,
           list_contains(seen_in, quarter_label) AS is_here,
           coalesce(list_contains(seen_in, previous_quarter), false) AS was_here
    FROM snapshot_sequence LEFT JOIN lives USING (city)
)
SELECT city, quarter_label, previous_quarter, count(*) FILTER (is_here) AS active_listings,
       count(*) FILTER (first_seen = quarter_label) AS new_listings,
       count(*) FILTER (is_here AND was_here) AS retained_listings,
       count(*) FILTER (is_here AND NOT was_here AND first_seen < quarter_label)
           AS returned_listings,
       count(*) FILTER (was_here AND NOT is_here) AS gone_listings,
       gone_listings / nullif(count(*) FILTER (was_here), 0) AS churn_rate
FROM states
GROUP BY city, quarter_label, previous_quarter
