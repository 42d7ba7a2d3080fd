-- Each listing-night as the newest snapshot that covers it has it.
SELECT listing_id, city, date, available, minimum_nights, maximum_nights,
       min(quarter_label) OVER night AS first_quarter, quarter_label AS latest_quarter
FROM silver_calendar
WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
WINDOW night AS (PARTITION BY listing_id, city, date)
QUALIFY quarter_label = max(quarter_label) OVER night
