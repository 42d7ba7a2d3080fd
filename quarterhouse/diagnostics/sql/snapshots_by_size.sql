-- Calendar snapshots by quarter, largest first.
SELECT _source_city AS city, _source_quarter AS quarter_label, count(*) AS row_count
FROM raw_calendar GROUP BY ALL ORDER BY quarter_label, row_count DESC, city
