-- Each delivered date and its day.
SELECT delivered.date AS date, parsed_calendar.date AS parsed, count(*) AS row_count
FROM parsed_calendar GROUP BY 1, 2
