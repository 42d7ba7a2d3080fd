-- Hosts joined by chains of shared listings, by spreading the lesser ids along every link.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT host_id, listing_id, city FROM silver_listings WHERE host_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.host_id, other.host_id AS partner
    FROM holdings AS one JOIN holdings AS other USING (listing_id, city)
), reached AS (
    SELECT host_id, host_id AS origin FROM holdings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (host_id) WHERE origin < partner
), members AS (
    SELECT host_id, min(origin) AS network_id FROM reached GROUP BY host_id
), networks AS (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts,
           count(DISTINCT (listing_id, city)) FILTER (listing_id IS NOT NULL) AS network_listings
    FROM members JOIN holdings USING (host_id)
    GROUP BY network_id
)
SELECT * FROM members JOIN networks USING (network_id)
