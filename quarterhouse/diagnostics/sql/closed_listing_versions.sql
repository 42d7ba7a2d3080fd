-- Versions that end in the newest quarter.
SELECT * FROM remerged_listing_history
WHERE effective_end_quarter = (SELECT max(quarter_label) FROM silver_listings)
