SELECT * EXCLUDE (outdoor_seating, snapshot_date)
FROM venue_exports
WHERE snapshot_date = (SELECT max(snapshot_date) FROM venue_exports)
