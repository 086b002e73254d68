WITH RECURSIVE
directory AS $distinct_venues,
close AS (
    SELECT a.meta_osm_id, b.meta_osm_id AS neighbour, count(*) OVER (PARTITION BY a.meta_osm_id) AS neighbours
    FROM directory a JOIN directory b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE $metres <= 50
),
reached (core, origin) AS (
    SELECT meta_osm_id, meta_osm_id FROM close WHERE neighbours >= 5
    UNION
    SELECT meta_osm_id, origin FROM reached JOIN close ON neighbour = core WHERE neighbours >= 5
)
SELECT meta_osm_id, neighbours, neighbours >= 5 AS is_core, min(district) AS district_id
FROM close LEFT JOIN (SELECT core, min(origin) AS district FROM reached GROUP BY core) ON core = neighbour
GROUP BY ALL
