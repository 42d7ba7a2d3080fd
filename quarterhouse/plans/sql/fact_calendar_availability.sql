-- The silver calendar with its date as a key.
SELECT listing_id, strftime(date, '%Y%m%d')::INTEGER AS date_key,
       * EXCLUDE (listing_id, date, _ingested_at)
FROM silver_calendar
