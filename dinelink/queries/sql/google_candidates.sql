WITH log AS (FROM google_responses)
SELECT
    osm_name, geo_osm, alimconfiance_name, geo_alimconfiance, meta_osm_id, adresse_2_ua, code_postal, com_name, ranking
FROM $ranked_unfetched_mart
WHERE used + ranking <= 5000
