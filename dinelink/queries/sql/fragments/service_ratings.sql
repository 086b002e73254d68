SELECT 'google' AS service, meta_osm_id, created_at, google_rating AS rating, google_nb_rating AS reviews
FROM $stage_google_ratings
UNION ALL
SELECT 'tripadvisor', * FROM $stage_tripadvisor_ratings
