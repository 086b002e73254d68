SELECT DISTINCT ON (meta_osm_id) *
FROM (SELECT * EXCLUDE (outdoor_seating) FROM venue_exports WHERE meta_osm_id IS NOT NULL) venue
ORDER BY snapshot_date DESC, meta_last_update DESC NULLS LAST, venue
