-- Each delivered superhost flag and its status.
SELECT delivered.host_is_superhost AS host_is_superhost,
       parsed_listings.host_is_superhost AS parsed, count(*) AS row_count
FROM parsed_listings GROUP BY 1, 2
