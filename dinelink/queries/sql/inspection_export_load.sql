SELECT * EXCLUDE (snapshot_date)
FROM inspection_exports
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inspection_exports)
