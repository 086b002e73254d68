SELECT *, stored_rows > 0 AS blocks_merge
FROM (
    SELECT
        snapshot_date,
        meta_osm_id,
        count(*) AS export_rows,
        count(DISTINCT e) AS distinct_rows,
        (SELECT count(*) FROM venues WHERE venues.meta_osm_id = e.meta_osm_id) AS stored_rows
    FROM (SELECT * EXCLUDE (outdoor_seating) FROM venue_exports WHERE meta_osm_id IS NOT NULL) e
    GROUP BY snapshot_date, meta_osm_id
    HAVING export_rows > 1
)
