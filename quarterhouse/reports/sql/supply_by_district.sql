-- Listings and neighbourhoods in use per district and snapshot.
SELECT fact.city, neighbourhood_group, quarter_label, count(*) AS listing_count,
       count(DISTINCT neighbourhood_key) AS neighbourhood_count
FROM fact_listing_snapshot AS fact JOIN dim_neighbourhood USING (neighbourhood_key)
GROUP BY ALL
