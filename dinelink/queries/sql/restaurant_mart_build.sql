SELECT * EXCLUDE (created_at)
FROM $matched_restaurants
LEFT JOIN $stage_google_ratings USING (meta_osm_id)
LEFT JOIN $stage_tripadvisor_ratings USING (meta_osm_id)
