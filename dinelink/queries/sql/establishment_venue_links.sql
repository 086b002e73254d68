SELECT
    siret,
    meta_osm_id,
    coalesce(bool_or(osm_siret = siret), false) AS same_siret,
    min(distance_name_label) AS name_distance,
    min(metres) AS metres,
    count(*) OVER (PARTITION BY siret) AS venues_of_siret,
    count(*) OVER (PARTITION BY meta_osm_id) AS sirets_of_venue
FROM (SELECT *, alimconfiance_siret AS siret FROM $pairs)
WHERE accepted AND meta_osm_id IS NOT NULL AND $valid_siret
GROUP BY siret, meta_osm_id
