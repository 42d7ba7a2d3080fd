-- Neighbourhoods that fewer than ten others of their snapshot outnumber.
WITH sized AS (
    SELECT city, neighbourhood_name, quarter_label, count(*) AS listing_count
    FROM fact_listing_snapshot
    WHERE neighbourhood_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT 1 + count(*) FROM sized AS larger
    WHERE larger.city = sized.city AND larger.quarter_label = sized.quarter_label
      AND larger.listing_count > sized.listing_count
)::INTEGER AS rnk
FROM sized
WHERE rnk <= 10
