SELECT
    dep_name,
    com_name,
    row_number() OVER town::INTEGER AS town_rank,
    meta_osm_id, osm_name, date_inspection, google_rating, google_nb_rating
FROM (
    SELECT DISTINCT ON (meta_osm_id) *
    FROM $mart_with_latest_ratings
    WHERE COLUMNS(['meta_osm_id', 'dep_name', 'com_name', 'google_rating']) IS NOT NULL
    ORDER BY date_inspection DESC NULLS LAST, app_code_synthese_eval_sanit DESC NULLS LAST, dep_name, com_name, osm_name
)
WHERE app_code_synthese_eval_sanit = 1
WINDOW town AS (
    PARTITION BY dep_name, com_name ORDER BY google_rating DESC, google_nb_rating DESC NULLS LAST, meta_osm_id
)
QUALIFY town_rank <= 10
