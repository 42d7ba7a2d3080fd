-- The newest quarter's listings with their tracked columns.
SELECT listing_id, city, quarter_label, neighbourhood_key, room_type, accommodates, bedrooms
FROM fact_listing_snapshot
QUALIFY quarter_label = max(quarter_label) OVER ()
