SELECT meta_osm_id, created_at, json_extract_string($document, '$.data[0].location_id') AS location_id
FROM tripadvisor_searches
WHERE location_id IS NOT NULL
