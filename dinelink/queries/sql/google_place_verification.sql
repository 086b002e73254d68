WITH found AS (
    SELECT
        meta_osm_id,
        json_extract_string($document, '$.places[0]') AS place,
        place ->> '$.displayName.text' AS name,
        (place -> '$.location.longitude')::DOUBLE AS lon,
        (place -> '$.location.latitude')::DOUBLE AS lat
    FROM $newest_answers
    WHERE endpoint = 'google_search'
)
SELECT
    meta_osm_id,
    $metres AS metres,
    levenshtein(a.clean_name, b.clean_name) AS name_distance,
    place ->> '$.businessStatus' AS business_status,
    CASE
        WHEN place IS NULL THEN 'no_place'
        WHEN metres > 30 OR name_distance > 3 THEN 'other'
        WHEN metres IS NULL OR name_distance IS NULL THEN 'unknown'
        ELSE 'same'
    END AS verdict
FROM $distinct_venues a JOIN (SELECT *, $cleaned_name AS clean_name FROM found) b USING (meta_osm_id)
