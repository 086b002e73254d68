SELECT
    siret,
    meta_osm_id,
    $metres AS metres,
    levenshtein(a.clean_name, b.clean_name) AS name_distance,
    (a.com_code = b.com_code) IS TRUE AS same_town
FROM $establishment_status a JOIN $distinct_venues b USING (siret)
WHERE metres IS NULL OR metres > 30
