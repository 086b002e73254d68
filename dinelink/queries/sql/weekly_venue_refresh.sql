WITH merged AS $venue_export_merge
FROM (WITH venues AS (FROM merged) FROM $restaurant_mart_build)
