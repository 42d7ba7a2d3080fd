-- A profile of each delivered listing column per quarter.
WITH cells AS (
    SELECT * FROM (
        SELECT delivered.*, MAP {
            'host_since': host_since_date IS NULL,
            'host_is_superhost': parsed.host_is_superhost IS NULL,
            'host_listings_count': parsed.host_listings_count IS NULL,
            'accommodates': parsed.accommodates IS NULL,
            'bedrooms': parsed.bedrooms IS NULL,
            'price': parsed.price IS NULL,
            'number_of_reviews': parsed.number_of_reviews IS NULL,
            'review_scores_rating': parsed.review_scores_rating IS NULL
        } AS parsed_to_null
        FROM parsed_listings AS parsed
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (
            id, listing_url, name, host_id, host_since, host_is_superhost, host_listings_count,
            neighbourhood_cleansed, room_type, accommodates, bedrooms, bathrooms_text, price,
            number_of_reviews, review_scores_rating
        )
    )
)
SELECT _source_quarter AS quarter_label, column_name, count(*) AS total_rows,
       count(*) - count(cell) AS null_rows,
       count(cell) FILTER (parsed_to_null[column_name]) AS unparsed_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY 1, 2
