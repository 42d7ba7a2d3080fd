-- Every delivered listing row in the silver columns, repeats included.
SELECT id AS listing_id, host_id, host_since AS host_since_date,
       CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
       host_listings_count, neighbourhood_cleansed AS neighbourhood,
       CASE WHEN folded_room_type LIKE '%entire%' THEN 'Entire place'
            WHEN folded_room_type LIKE '%private%' THEN 'Private room'
            WHEN folded_room_type LIKE '%shared%' THEN 'Shared room'
            WHEN folded_room_type LIKE '%hotel%' THEN 'Hotel room'
            ELSE room_type END AS room_type,
       accommodates, bedrooms, bathrooms_text,
       CASE WHEN isfinite(price) THEN price END AS price,
       number_of_reviews, coalesce(number_of_reviews > 0, false) AS has_reviews,
       CASE WHEN isfinite(review_scores_rating) THEN review_scores_rating END
           AS review_scores_rating,
       _source_city AS city, _source_quarter AS quarter_label, _ingested_at, delivered
FROM (
    SELECT id, host_id, host_is_superhost, neighbourhood_cleansed, room_type, bathrooms_text,
           _source_city, _source_quarter, _ingested_at, delivered,
           translate(room_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded_room_type,
           TRY_CAST(nullif(nullif(since.y, ''), '0000') || '-' || coalesce(nullif(since.m, ''), '1')
                    || '-' || coalesce(nullif(since.d, ''), '1') AS DATE) AS host_since,
           TRY_CAST(regexp_extract(
               COLUMNS(['host_listings_count', 'accommodates', 'bedrooms', 'number_of_reviews']),
               '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER),
           TRY_CAST(regexp_extract(
               COLUMNS(['price', 'review_scores_rating']),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
    FROM (
        SELECT * REPLACE (translate(price, '$,', '') AS price), delivered,
               regexp_extract(host_since,
                              '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                              ['y', 'm', 'd']) AS since
        FROM raw_listings AS delivered
    )
)
