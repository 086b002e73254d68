-- The nearby pairs, each with its `metres`, its whole `inspection` and whether the mart's rule has `accepted` it.
WITH close AS (
    SELECT inspection, venue, $metres AS metres
    FROM (SELECT inspection, geores.* FROM $restaurant_inspections inspection) a
    JOIN (SELECT venue, meta_geo_point.* FROM $restaurant_venues venue) b
        ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE metres <= 30
)
SELECT
    osm_name: venue.name, osm_clean_name: venue.clean_name, osm_siret: venue.siret, geo_osm: venue.meta_geo_point,
    geopandas_osm: list_transform([venue.meta_geo_point], lambda p: $wkb_of_point)[1],
    alimconfiance_name: inspection.app_libelle_etablissement, alimconfiance_clean_name: inspection.clean_name,
    alimconfiance_siret: inspection.siret, geo_alimconfiance: inspection.geores,
    geopandas_alimconfiance: list_transform([inspection.geores], lambda p: $wkb_of_point)[1],
    distance_name_label: levenshtein(osm_clean_name, alimconfiance_clean_name),
    venue.type, venue.stars, inspection.synthese_eval_sanit, inspection.app_code_synthese_eval_sanit,
    venue.meta_osm_id, inspection.adresse_2_ua, inspection.code_postal, inspection.libelle_commune,
    inspection.date_inspection, inspection.reg_name, inspection.dep_name, inspection.com_name, inspection.full_address,
    metres,
    inspection,
    accepted: distance_name_label IS NOT NULL AND (distance_name_label <= 3 OR osm_siret = alimconfiance_siret) IS TRUE
FROM close
