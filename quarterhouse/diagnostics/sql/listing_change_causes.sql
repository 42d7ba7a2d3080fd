-- The columns, known on both sides, in which the newest versions differ from those they close.
SELECT listing_id, city, concat_ws(',',
           if(opened.neighbourhood_key <> closed.neighbourhood_key, 'neighbourhood_key', NULL),
           if(opened.room_type <> closed.room_type, 'room_type', NULL),
           if(opened.accommodates <> closed.accommodates, 'accommodates', NULL),
           if(opened.bedrooms <> closed.bedrooms, 'bedrooms', NULL)
       ) AS changed_columns
FROM opened_listing_versions AS opened
JOIN closed_listing_versions AS closed USING (listing_id, city)
