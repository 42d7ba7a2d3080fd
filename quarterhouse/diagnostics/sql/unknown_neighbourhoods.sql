-- Names that the lookup lacks, and the keys they would get.
SELECT city, neighbourhood, count(*) AS row_count,
       ('0x' || md5(format('{}:{}{}:{}', length(city), city, length(neighbourhood),
                           neighbourhood))[:15])::BIGINT AS neighbourhood_key
FROM neighbourhood_lookups AS lookups
WHERE neighbourhood IS NOT NULL AND lookups.neighbourhood_key IS NULL
GROUP BY city, neighbourhood
