-- Each room type's fraction of its snapshot.
SELECT city, quarter_label, room_type, count(*) AS listing_count,
       listing_count / total_listings AS pct_of_city_listings
FROM silver_listings JOIN city_comparison_summary USING (city, quarter_label)
GROUP BY city, quarter_label, room_type, total_listings
