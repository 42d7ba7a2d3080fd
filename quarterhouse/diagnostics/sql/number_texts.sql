-- Each delivered count and rating and its number.
SELECT field, text, count(*) AS row_count, parsed
FROM (
    SELECT unnest(['host_listings_count', 'accommodates', 'bedrooms', 'number_of_reviews',
                   'review_scores_rating']) AS field,
           unnest([delivered.host_listings_count, delivered.accommodates, delivered.bedrooms,
                   delivered.number_of_reviews, delivered.review_scores_rating]) AS text,
           unnest([host_listings_count, accommodates, bedrooms, number_of_reviews,
                   review_scores_rating]) AS parsed
    FROM parsed_listings
)
GROUP BY ALL
