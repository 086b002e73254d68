SELECT endpoint, meta_osm_id, response, created_at FROM $usable_calls
