-- Listing history as it is stored.
SELECT * EXCLUDE (neighbourhood_name) FROM dim_listing
