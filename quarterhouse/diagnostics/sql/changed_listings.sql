-- Listings whose version of the newest quarter closes another.
SELECT listing_id, city, neighbourhood_key, room_type, accommodates, bedrooms
FROM opened_listing_versions SEMI JOIN closed_listing_versions USING (listing_id, city)
