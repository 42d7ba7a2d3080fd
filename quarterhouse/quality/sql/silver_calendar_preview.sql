-- The first ten silver calendar rows in key order.
SELECT *
FROM silver_calendar
ORDER BY city, quarter_label, listing_id NULLS LAST, date NULLS LAST
LIMIT 10
