WITH
merged AS $venue_export_merge,
earlier AS $matched_restaurants,
later AS (WITH inspections AS $inspection_export_load, venues AS (FROM merged) FROM $matched_restaurants)
SELECT 'insert' AS change_type, * FROM later ANTI JOIN earlier USING (alimconfiance_name, geopandas_osm, osm_name)
UNION ALL
SELECT 'delete', * FROM earlier ANTI JOIN later USING (alimconfiance_name, geopandas_osm, osm_name)
UNION ALL
SELECT 'update', *
FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (alimconfiance_name, geopandas_osm, osm_name)
