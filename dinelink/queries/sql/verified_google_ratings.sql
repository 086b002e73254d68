WITH newest AS $newest_answers,
places AS (
    WITH google_responses AS (FROM newest WHERE endpoint = 'google_search')
    SELECT *, display_name AS name, $cleaned_name AS clean_name FROM $google_places_parsed
)
SELECT DISTINCT ON (meta_osm_id)
    meta_osm_id, created_at, place_index, display_name, rating, rating_count, business_status, $metres AS metres
FROM $distinct_venues a JOIN places b USING (meta_osm_id)
WHERE metres <= 30
    AND a.clean_name <> ''
    AND levenshtein(a.clean_name, b.clean_name) <= least(3, length(a.clean_name) // 5, length(b.clean_name) // 5)
    AND NOT $numbers_differ
ORDER BY levenshtein(a.clean_name, b.clean_name), round(metres * 100), place_index
