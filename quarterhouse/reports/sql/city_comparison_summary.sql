-- Supply, price, superhost share and rating per snapshot.
SELECT city, quarter_label, count(*) AS total_listings, mean(price) AS avg_price,
       count(*) FILTER (host_is_superhost) AS superhost_count,
       superhost_count / total_listings AS superhost_pct,
       mean(review_scores_rating) AS avg_review_score
FROM silver_listings
GROUP BY city, quarter_label
