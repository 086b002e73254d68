SELECT DISTINCT ON (siret)
    siret,
    date_inspection AS last_date,
    app_code_synthese_eval_sanit AS grade,
    app_libelle_etablissement AS name,
    clean_name,
    geores.lon AS lon,
    geores.lat AS lat,
    com_code,
    min(date_inspection) OVER (PARTITION BY siret) AS first_date,
    count(*) OVER (PARTITION BY siret) AS inspection_rows
FROM $restaurant_inspections
WHERE $valid_siret
ORDER BY last_date DESC NULLS LAST, grade DESC NULLS LAST, name, lon, lat, com_code
