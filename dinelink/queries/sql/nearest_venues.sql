SELECT siret, neighbour_rank, meta_osm_id, metres, name_distance
FROM (
    SELECT
        a.siret,
        meta_osm_id,
        $metres AS metres,
        levenshtein(a.clean_name, b.clean_name) AS name_distance,
        row_number() OVER (PARTITION BY a.siret ORDER BY round(metres * 1000), meta_osm_id)::INTEGER AS neighbour_rank
    FROM $establishment_status a JOIN $distinct_venues b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE metres <= 500
)
WHERE neighbour_rank <= 3
