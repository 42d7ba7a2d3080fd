-- Rows per dataset and snapshot in each layer.
SELECT dataset, city, quarter_label, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       nullif(count(*) FILTER (layer = 'silver'), 0) AS silver_rows,
       count(*) FILTER (layer = 'gold') AS gold_rows
FROM (
    SELECT 'listings', 'bronze', _source_city, _source_quarter FROM raw_listings
    UNION ALL SELECT 'listings', 'silver', city, quarter_label FROM silver_listings
    UNION ALL SELECT 'listings', 'gold', city, quarter_label FROM fact_listing_snapshot
    UNION ALL SELECT 'calendar', 'bronze', _source_city, _source_quarter FROM raw_calendar
    UNION ALL SELECT 'calendar', 'silver', city, quarter_label FROM silver_calendar
    UNION ALL SELECT 'calendar', 'gold', city, quarter_label FROM fact_calendar_availability
    UNION ALL SELECT 'neighbourhoods', 'bronze', _source_city, NULL FROM raw_neighbourhoods
    UNION ALL SELECT 'neighbourhoods', 'gold', city, NULL FROM dim_neighbourhood
) AS all_rows (dataset, layer, city, quarter_label)
GROUP BY ALL
