SELECT
    app_libelle_etablissement, siret, adresse_2_ua, code_postal, libelle_commune, date_inspection,
    app_libelle_activite_etablissement, synthese_eval_sanit, app_code_synthese_eval_sanit, agrement, geores, filtre,
    ods_type_activite, reg_name, reg_code, dep_name, dep_code, com_name, com_code
FROM $staged_inspections_with_raw
