SELECT DISTINCT ON (meta_osm_id)
    meta_osm_id, name, clean_name, siret, meta_geo_point.lon AS lon, meta_geo_point.lat AS lat, type, brand, cuisine,
    meta_code_com AS com_code,
    count(*) OVER (PARTITION BY meta_osm_id) AS source_rows
FROM (SELECT *, $cleaned_name AS clean_name FROM $staged_venues_with_raw)
WHERE type IN ('restaurant', 'fast_food') AND meta_osm_id IS NOT NULL
ORDER BY raw.meta_last_update DESC NULLS LAST, name, siret, lon, lat, type, brand, cuisine, com_code
