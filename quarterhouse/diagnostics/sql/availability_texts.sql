-- Each delivered availability and its state.
SELECT delivered.available AS available, parsed_calendar.available AS parsed, count(*) AS row_count
FROM parsed_calendar GROUP BY 1, 2
