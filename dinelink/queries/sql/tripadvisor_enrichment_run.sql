WITH
calls AS (FROM $usable_calls SEMI JOIN $tripadvisor_candidates USING (meta_osm_id)),
searches AS (
    SELECT *, json_extract_string($document, '$.data[0].location_id') AS first_hit
    FROM calls
    WHERE endpoint = 'tripadvisor_search'
)
FROM $logs WHERE endpoint <> 'google_search'
UNION ALL
SELECT endpoint, meta_osm_id, response, created_at FROM searches
UNION ALL
SELECT endpoint, meta_osm_id, response, created_at
FROM calls d
SEMI JOIN searches s ON s.meta_osm_id = d.meta_osm_id AND s.first_hit = d.location_id AND s.created_at <= d.created_at
WHERE endpoint = 'tripadvisor_details'
