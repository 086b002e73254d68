WITH inspections AS (SELECT * EXCLUDE (snapshot_date) FROM inspection_exports)
SELECT DISTINCT meta_osm_id, alimconfiance_siret AS siret, date_inspection, app_code_synthese_eval_sanit AS grade
FROM $pairs
WHERE accepted AND meta_osm_id IS NOT NULL AND grade BETWEEN 3 AND 5
