-- Delivered listing rows without a rating, per snapshot and overall.
SELECT city, quarter_label,
       count(*) - count(review_scores_rating) AS null_review_scores_rating_rows,
       count(*) AS total_rows,
       100 * null_review_scores_rating_rows / nullif(total_rows, 0)
           AS null_review_scores_rating_percent
FROM parsed_listings
GROUP BY GROUPING SETS ((city, quarter_label), ())
