-- Silver listings with the key and the name of their neighbourhood.
SELECT listing_id, host_id, neighbourhood_key, room_type, accommodates, bedrooms, price,
       number_of_reviews, has_reviews, review_scores_rating, host_is_superhost,
       host_listings_count, listing.city, quarter_label, neighbourhood_name
FROM silver_listings AS listing
LEFT JOIN dim_neighbourhood AS place
    ON place.city = listing.city AND place.neighbourhood_name = listing.neighbourhood
