-- Listings whose version of the newest quarter closes none.
SELECT listing_id, city, neighbourhood_key, room_type, accommodates, bedrooms
FROM opened_listing_versions ANTI JOIN closed_listing_versions USING (listing_id, city)
