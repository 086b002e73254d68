SELECT DISTINCT ON (endpoint, meta_osm_id) * FROM $logs ORDER BY created_at DESC, response DESC
