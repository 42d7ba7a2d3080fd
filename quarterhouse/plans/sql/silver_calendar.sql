-- One row per listing, day and snapshot: the latest delivered, then the greatest values.
SELECT * EXCLUDE (delivered)
FROM parsed_calendar
QUALIFY row_number() OVER (
    PARTITION BY listing_id, date, city, quarter_label
    ORDER BY _ingested_at DESC, available DESC NULLS LAST,
             minimum_nights DESC NULLS LAST, maximum_nights DESC NULLS LAST
) = 1
