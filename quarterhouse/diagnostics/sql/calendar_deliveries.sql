-- Rows per calendar snapshot and ingest time.
SELECT _source_city AS city, _source_quarter AS quarter_label, _ingested_at, count(*) AS row_count
FROM raw_calendar GROUP BY ALL
