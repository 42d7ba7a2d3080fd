-- The days between a calendar's row and its next one.
SELECT listing_id, city, quarter_label, date + 1 AS gap_start,
       lead(date) OVER (PARTITION BY listing_id, city, quarter_label ORDER BY date) - 1 AS gap_end,
       (gap_end - date)::INTEGER AS missing_days
FROM silver_calendar
WHERE listing_id IS NOT NULL AND date IS NOT NULL
QUALIFY missing_days > 0
