-- Delivered calendar rows with an adjusted price, per city and overall.
SELECT _source_city AS city, count(adjusted_price) AS non_null_adjusted_price_rows,
       count(*) AS total_rows
FROM raw_calendar GROUP BY ROLLUP (_source_city)
