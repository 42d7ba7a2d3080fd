-- Delivered stay limits whose minimum is above the maximum.
SELECT minimum_nights, maximum_nights, count(*) AS row_count
FROM parsed_calendar WHERE minimum_nights > maximum_nights GROUP BY ALL
