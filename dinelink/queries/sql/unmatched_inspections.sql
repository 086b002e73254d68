SELECT
    app_libelle_etablissement, siret, date_inspection, app_code_synthese_eval_sanit, full_address, com_code,
    CASE
        WHEN geores IS NULL THEN 'no_point'
        WHEN app_libelle_etablissement IS NULL THEN 'no_name'
        WHEN NOT near_venue THEN 'no_venue_nearby'
        ELSE 'no_agreement'
    END AS reason
FROM $inspection_outcomes
WHERE NOT matched
