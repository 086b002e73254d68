-- The matches among `judged`, which holds nearby pairs with the flag `accepted`.
SELECT DISTINCT ON (alimconfiance_name, geopandas_osm, osm_name) * EXCLUDE (metres, inspection, accepted)
FROM (
    SELECT
        *,
        count(*) OVER restaurant AS nb_inspections,
        list_sort(list(
            '{"date_inspection":' || coalesce('"' || date_inspection || '"', 'null')
            || ',"app_code_synthese_eval_sanit":' || coalesce(app_code_synthese_eval_sanit::VARCHAR, 'null') || '}'
        ) OVER restaurant) AS inspections_dict
    FROM judged
    WINDOW restaurant AS (PARTITION BY alimconfiance_name, geopandas_osm, osm_name)
)
WHERE accepted
ORDER BY
    date_inspection DESC NULLS LAST, meta_osm_id, alimconfiance_siret, osm_siret, geo_alimconfiance, type, stars,
    synthese_eval_sanit, app_code_synthese_eval_sanit, adresse_2_ua, code_postal, libelle_commune, reg_name, dep_name,
    com_name
