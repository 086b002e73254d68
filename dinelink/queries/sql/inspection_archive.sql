SELECT unnest(inspection), * EXCLUDE (inspection)
FROM (
    SELECT
        inspection,
        min(snapshot_date) AS first_seen,
        max(snapshot_date) AS last_seen,
        count(DISTINCT snapshot_date) AS exports_seen,
        last_seen = (SELECT max(snapshot_date) FROM inspection_exports) AS in_latest
    FROM $inspection_export_rows
    GROUP BY inspection
)
