-- Fact rows without a partner in the star, per snapshot.
WITH facts AS (
    SELECT city, quarter_label, true AS is_listing, neighbourhood_key, host_id, NOT EXISTS (
        SELECT 1 FROM fact_calendar_availability AS other
        WHERE other.listing_id = own.listing_id AND other.city = own.city
          AND other.quarter_label = own.quarter_label
    ) AS is_alone
    FROM fact_listing_snapshot AS own
    UNION ALL BY NAME
    SELECT city, quarter_label, false AS is_listing, date_key, NOT EXISTS (
        SELECT 1 FROM fact_listing_snapshot AS other
        WHERE other.listing_id = own.listing_id AND other.city = own.city
          AND other.quarter_label = own.quarter_label
    ) AS is_alone
    FROM fact_calendar_availability AS own
)
SELECT city, quarter_label, count(*) FILTER (is_listing) AS listing_rows,
       count(*) FILTER (is_listing AND neighbourhood_key IS NULL) AS listings_without_neighbourhood,
       count(*) FILTER (is_listing AND host_id IS NULL) AS listings_without_host,
       count(*) FILTER (is_listing AND is_alone) AS listings_without_calendar,
       count(*) FILTER (NOT is_listing) AS calendar_rows,
       count(*) FILTER (NOT is_listing AND is_alone) AS days_without_listing,
       count(*) FILTER (NOT is_listing AND date_key IS NULL) AS days_without_date
FROM facts
GROUP BY ALL
