SELECT
    meta_osm_id,
    matches,
    (SELECT count(*) FROM google_responses g WHERE g.meta_osm_id = m.meta_osm_id) AS google_rows,
    (SELECT count(*) FROM tripadvisor_details t WHERE t.meta_osm_id = m.meta_osm_id) AS tripadvisor_rows,
    mart_rows,
    mart_rows / sum(mart_rows) OVER () AS mart_share
FROM (
    SELECT meta_osm_id, count(DISTINCT (alimconfiance_name, geopandas_osm, osm_name)) AS matches, count(*) AS mart_rows
    FROM $restaurant_mart_build
    GROUP BY ALL
) m
