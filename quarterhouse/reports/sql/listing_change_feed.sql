-- The attributes in which a listing version differs from the one it closed.
SELECT *
FROM (
    SELECT listing_id, city, later.effective_start_quarter AS changed_in,
           unnest(['neighbourhood_name', 'room_type', 'accommodates', 'bedrooms']) AS attribute,
           unnest([earlier.neighbourhood_name, earlier.room_type,
                   earlier.accommodates::VARCHAR, earlier.bedrooms::VARCHAR]) AS old_value,
           unnest([later.neighbourhood_name, later.room_type,
                   later.accommodates::VARCHAR, later.bedrooms::VARCHAR]) AS new_value
    FROM dim_listing AS earlier JOIN dim_listing AS later USING (listing_id, city)
    WHERE earlier.effective_end_quarter = later.effective_start_quarter
)
WHERE old_value IS DISTINCT FROM new_value
