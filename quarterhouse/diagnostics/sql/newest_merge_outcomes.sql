-- What the newest quarter did for each version that is current after it.
SELECT version.city,
       CASE WHEN closed.city IS NOT NULL THEN 'CHANGED'
            WHEN version.effective_start_quarter = (SELECT max(quarter_label) FROM silver_listings)
                THEN 'NEW'
            WHEN seen.city IS NOT NULL THEN 'UNCHANGED'
            ELSE 'ABSENT' END AS outcome,
       count(*) AS row_count
FROM dim_listing AS version
LEFT JOIN closed_listing_versions AS closed USING (listing_id, city)
LEFT JOIN newest_listing_snapshot AS seen USING (listing_id, city)
WHERE version.is_current
GROUP BY 1, 2
