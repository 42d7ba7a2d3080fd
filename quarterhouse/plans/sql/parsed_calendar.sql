-- Every delivered calendar row in the silver columns, repeats included.
SELECT listing_id, date, available, available IS NOT NULL AS has_valid_availability,
       minimum_nights, maximum_nights,
       coalesce(minimum_nights > maximum_nights, false) AS has_nights_anomaly,
       _source_city AS city, _source_quarter AS quarter_label, _ingested_at, delivered
FROM (
    SELECT listing_id, _source_city, _source_quarter, _ingested_at, delivered,
           TRY_CAST(nullif(nullif(part.y, ''), '0000') || '-' || coalesce(nullif(part.m, ''), '1')
                    || '-' || coalesce(nullif(part.d, ''), '1') AS DATE) AS date,
           CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
           TRY_CAST(regexp_extract(COLUMNS(['minimum_nights', 'maximum_nights']),
                                   '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
    FROM (
        SELECT *, delivered,
               regexp_extract(date, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                              ['y', 'm', 'd']) AS part
        FROM raw_calendar AS delivered
    )
)
