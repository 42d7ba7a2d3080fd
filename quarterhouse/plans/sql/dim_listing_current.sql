-- Each listing's latest attributes.
SELECT listing_id, host_id, neighbourhood, room_type, accommodates, bedrooms, city, quarter_label,
       true AS is_current
FROM latest_listings
