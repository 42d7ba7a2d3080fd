-- Runs of consecutive days with one availability, found by counting the breaks before each day.
WITH marked AS (
    SELECT *, date - lag(date) OVER days = 1 AND available = lag(available) OVER days AS continues
    FROM silver_calendar
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    WINDOW days AS (PARTITION BY listing_id, city, quarter_label ORDER BY date)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY listing_id, city, quarter_label ORDER BY date
    ) AS stretch
    FROM marked
)
SELECT listing_id, city, quarter_label, min(date) AS start_date, max(date) AS end_date, available,
       count(*)::INTEGER AS nights,
       coalesce(available AND nights < first(minimum_nights ORDER BY date), false)
           AS below_minimum_stay
FROM numbered
GROUP BY listing_id, city, quarter_label, stretch, available
