-- Delivered room types and their normal forms.
SELECT delivered.room_type AS room_type, parsed_listings.room_type AS room_type_normalized,
       count(*) AS row_count
FROM parsed_listings
GROUP BY 1, 2
ORDER BY row_count DESC
