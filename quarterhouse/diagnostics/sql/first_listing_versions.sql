-- The oldest quarter's listing versions, still open.
SELECT * EXCLUDE (neighbourhood_name)
         REPLACE (NULL::VARCHAR AS effective_end_quarter, true AS is_current)
FROM dim_listing
WHERE effective_start_quarter = (SELECT min(quarter_label) FROM silver_listings)
