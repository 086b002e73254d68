WITH sightings AS (
    WITH venues AS (FROM venue_exports)
    SELECT meta_osm_id, max(raw.snapshot_date) AS last_seen FROM $staged_venues_with_raw GROUP BY ALL
)
SELECT meta_osm_id, count(*) AS matches, max(date_inspection) AS last_inspection, last_seen
FROM $matched_restaurants LEFT JOIN sightings USING (meta_osm_id)
WHERE meta_osm_id IS NOT NULL AND (last_seen = (SELECT max(snapshot_date) FROM venue_exports)) IS NOT TRUE
GROUP BY ALL
