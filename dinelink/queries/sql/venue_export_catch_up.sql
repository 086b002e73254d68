-- `steps` follows the stored ids from export to export, to learn which exports are applied. An id then has as many
-- rows as its first applied export had, with the values of its last.
WITH RECURSIVE
days AS (
    SELECT
        snapshot_date,
        row_number() OVER (ORDER BY snapshot_date) AS step,
        list(meta_osm_id) AS ids,
        coalesce(list(meta_osm_id) FILTER (copies > 1), []) AS repeated
    FROM (SELECT snapshot_date, meta_osm_id, count(*) AS copies FROM venue_exports GROUP BY ALL)
    GROUP BY snapshot_date
),
steps (step, stored, applied_date) AS (
    SELECT 0::BIGINT, []::VARCHAR[], NULL::DATE
    UNION ALL
    SELECT
        days.step,
        if(list_has_any(stored, repeated), stored, stored || ids),
        if(list_has_any(stored, repeated), NULL, snapshot_date)
    FROM steps JOIN days ON days.step = steps.step + 1
),
applied AS (
    SELECT *, min(snapshot_date) OVER id AS first_date, max(snapshot_date) OVER id AS last_date
    FROM venue_exports SEMI JOIN steps ON snapshot_date = applied_date
    WINDOW id AS (PARTITION BY meta_osm_id)
)
SELECT newest.* EXCLUDE (outdoor_seating, snapshot_date, first_date, last_date)
FROM applied newest
LEFT JOIN applied oldest
    ON oldest.meta_osm_id = newest.meta_osm_id
    AND oldest.snapshot_date = oldest.first_date
    AND oldest.first_date < oldest.last_date
WHERE newest.meta_osm_id IS NULL OR newest.snapshot_date = newest.last_date
