SELECT DISTINCT ON (visit.meta_osm_id, date_inspection) visit.*, created_at AS rated_at, google_rating, google_nb_rating
FROM (
    SELECT meta_osm_id, date_inspection, max(app_code_synthese_eval_sanit) AS grade
    FROM $pairs
    WHERE accepted AND meta_osm_id IS NOT NULL AND date_inspection IS NOT NULL
    GROUP BY ALL
) visit
LEFT JOIN $stage_google_ratings rated
    ON rated.meta_osm_id = visit.meta_osm_id AND google_rating IS NOT NULL AND created_at < date_inspection::TIMESTAMP
ORDER BY created_at DESC, google_rating DESC, google_nb_rating DESC NULLS LAST
