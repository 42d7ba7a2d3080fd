-- Rows, newest quarter and last ingest per dataset and city.
SELECT 'listings' AS dataset, _source_city AS city, count(*) AS row_count,
       max(_source_quarter) AS newest_quarter, max(_ingested_at) AS last_ingested_at
FROM raw_listings GROUP BY ALL
UNION ALL
SELECT 'calendar', _source_city, count(*), max(_source_quarter), max(_ingested_at)
FROM raw_calendar GROUP BY ALL
UNION ALL
SELECT 'neighbourhoods', _source_city, count(*), NULL, NULL FROM raw_neighbourhoods GROUP BY ALL
