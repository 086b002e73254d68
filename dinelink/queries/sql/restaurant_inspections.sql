SELECT
    * EXCLUDE (name),
    $cleaned_name AS clean_name,
    adresse_2_ua || ' - ' || code_postal || ' ' || libelle_commune AS full_address
FROM (SELECT DISTINCT *, app_libelle_etablissement AS name FROM $stage_inspections WHERE filtre = 'Restaurants')
