-- Delivered calendar rows with any price text, per quarter and overall.
SELECT _source_quarter AS quarter_label, count(price) AS non_null_price_rows,
       count(*) AS total_rows
FROM raw_calendar
GROUP BY ROLLUP (_source_quarter)
