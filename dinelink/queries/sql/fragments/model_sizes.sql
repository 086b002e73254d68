-- The number of rows of each model, over whichever raw tables are in scope.
SELECT 'raw' AS layer, 'inspections' AS model, count(*) AS row_count FROM inspections
UNION ALL SELECT 'raw', 'venues', count(*) FROM venues
UNION ALL SELECT 'raw', 'google_responses', count(*) FROM google_responses
UNION ALL SELECT 'raw', 'tripadvisor_searches', count(*) FROM tripadvisor_searches
UNION ALL SELECT 'raw', 'tripadvisor_details', count(*) FROM tripadvisor_details
UNION ALL SELECT 'staging', 'stage_inspections', count(*) FROM $stage_inspections
UNION ALL SELECT 'staging', 'stage_venues', count(*) FROM $stage_venues
UNION ALL SELECT 'staging', 'stage_google_ratings', count(*) FROM $stage_google_ratings
UNION ALL SELECT 'staging', 'stage_tripadvisor_ratings', count(*) FROM $stage_tripadvisor_ratings
UNION ALL SELECT 'intermediate', 'restaurant_inspections', count(*) FROM $restaurant_inspections
UNION ALL SELECT 'intermediate', 'restaurant_venues', count(*) FROM $restaurant_venues
UNION ALL SELECT 'intermediate', 'nearby_pairs', count(*) FROM $nearby_pairs
UNION ALL SELECT 'mart', 'restaurant_mart_build', count(*) FROM $restaurant_mart_build
