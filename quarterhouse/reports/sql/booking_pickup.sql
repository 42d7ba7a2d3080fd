-- How the nights that two consecutive snapshots both cover changed between them.
WITH steps AS (
    SELECT city, quarter_label,
           lag(quarter_label) OVER (PARTITION BY city ORDER BY quarter_label) AS previous_quarter
    FROM silver_calendar GROUP BY city, quarter_label
)
SELECT steps.*, count(*) AS compared_nights,
       count(*) FILTER (earlier.available) AS previously_free,
       count(*) FILTER (earlier.available AND NOT later.available) AS newly_booked,
       count(*) FILTER (NOT earlier.available AND later.available) AS released,
       newly_booked / nullif(previously_free, 0) AS pickup_rate
FROM steps
JOIN silver_calendar AS later USING (city, quarter_label)
JOIN silver_calendar AS earlier
    ON earlier.city = steps.city AND earlier.quarter_label = previous_quarter
   AND earlier.listing_id = later.listing_id AND earlier.date = later.date
WHERE earlier.has_valid_availability AND later.has_valid_availability
GROUP BY 1, 2, 3
