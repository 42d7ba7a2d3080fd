-- Listing-days with and without a valid availability.
SELECT city, quarter_label, has_valid_availability, count(*) AS row_count
FROM silver_calendar GROUP BY ALL
