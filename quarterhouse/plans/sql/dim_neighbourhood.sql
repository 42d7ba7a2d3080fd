-- One row per name and city, keyed by a hash of the two.
SELECT neighbourhood AS neighbourhood_name, max(neighbourhood_group) AS neighbourhood_group,
       _source_city AS city,
       ('0x' || md5(length(_source_city) || ':' || _source_city
                    || coalesce(length(neighbourhood) || ':' || neighbourhood, '-'))[:15])::BIGINT
           AS neighbourhood_key
FROM raw_neighbourhoods
GROUP BY neighbourhood, _source_city
