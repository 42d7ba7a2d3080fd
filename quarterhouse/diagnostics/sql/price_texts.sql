-- Each delivered price and its amount.
SELECT delivered.price AS price, parsed_listings.price AS parsed, count(*) AS row_count
FROM parsed_listings GROUP BY 1, 2
