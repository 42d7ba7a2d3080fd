-- Each listing's neighbourhood and its key.
SELECT listing_id, city, quarter_label, neighbourhood, (
    SELECT neighbourhood_key FROM dim_neighbourhood AS place
    WHERE place.city = listing.city AND neighbourhood_name = neighbourhood
) AS neighbourhood_key
FROM silver_listings AS listing
