-- One row per listing and snapshot: the latest delivered, then the one with the greatest values.
SELECT * EXCLUDE (delivered)
FROM parsed_listings
QUALIFY row_number() OVER (
    PARTITION BY listing_id, city, quarter_label
    ORDER BY _ingested_at DESC, host_id DESC NULLS LAST, host_since_date DESC NULLS LAST,
             host_is_superhost DESC NULLS LAST, host_listings_count DESC NULLS LAST,
             neighbourhood DESC NULLS LAST, room_type DESC NULLS LAST,
             accommodates DESC NULLS LAST, bedrooms DESC NULLS LAST,
             bathrooms_text DESC NULLS LAST, price DESC NULLS LAST,
             number_of_reviews DESC NULLS LAST, review_scores_rating DESC NULLS LAST
) = 1
