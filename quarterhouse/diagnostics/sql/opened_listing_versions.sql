-- Versions that start in the newest quarter.
SELECT * FROM remerged_listing_history
WHERE effective_start_quarter = (SELECT max(quarter_label) FROM silver_listings)
