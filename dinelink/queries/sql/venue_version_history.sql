WITH
days AS (SELECT DISTINCT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS step FROM venue_exports),
sightings AS (
    SELECT DISTINCT ON (meta_osm_id, snapshot_date) meta_osm_id, name, type, siret, meta_geo_point, snapshot_date, step
    FROM venue_exports JOIN days USING (snapshot_date)
    WHERE meta_osm_id IS NOT NULL
    ORDER BY meta_last_update DESC NULLS LAST, name, type, siret, meta_geo_point
),
runs AS (
    SELECT * EXCLUDE (snapshot_date, step), min(snapshot_date) AS valid_from, max(step) AS last_step
    FROM (
        SELECT
            *,
            step - row_number() OVER (PARTITION BY meta_osm_id, name, type, siret, meta_geo_point ORDER BY step) AS run
        FROM sightings
    )
    GROUP BY ALL
)
SELECT
    meta_osm_id,
    row_number() OVER (PARTITION BY meta_osm_id ORDER BY valid_from)::INTEGER AS version_number,
    name, type, siret, meta_geo_point, valid_from,
    days.snapshot_date AS valid_to
FROM runs LEFT JOIN days ON days.step = last_step + 1
