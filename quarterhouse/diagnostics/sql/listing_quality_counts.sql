-- Faulty delivered listing rows, per snapshot and overall.
SELECT city, quarter_label, count(*) AS total_rows,
       count(*) - count(listing_id) AS null_id_rows, count(*) - count(host_id) AS null_host_rows,
       count(*) FILTER (price <= 0) AS non_positive_price_rows,
       count(*) FILTER (accommodates <= 0) AS no_guest_rows,
       count(*) FILTER (review_scores_rating NOT BETWEEN 0 AND 5) AS off_scale_rating_rows
FROM parsed_listings
GROUP BY GROUPING SETS ((city, quarter_label), ())
