WITH directory AS $distinct_venues
SELECT
    a.meta_osm_id AS first_id,
    b.meta_osm_id AS second_id,
    (a.clean_name = b.clean_name AND a.clean_name <> '') IS TRUE AS same_name,
    (a.siret = b.siret AND a.siret <> '') IS TRUE AS same_siret,
    $metres AS metres
FROM directory a JOIN directory b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE first_id < second_id AND metres <= 30 AND (same_name OR same_siret)
