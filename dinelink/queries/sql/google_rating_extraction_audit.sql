SELECT
    meta_osm_id,
    created_at,
    regexp_extract_all(response, '"rating":\s*([0-9.]+)', 1)[1]::DOUBLE AS google_rating,
    regexp_extract_all(response, '"userRatingCount":\s*([0-9.]+)', 1)[1]::BIGINT AS google_nb_rating,
    json_extract($document, '$.places[0].rating')::DOUBLE AS first_rating,
    json_extract($document, '$.places[0].userRatingCount')::BIGINT AS first_nb_rating
FROM google_responses
WHERE google_rating IS DISTINCT FROM first_rating OR google_nb_rating IS DISTINCT FROM first_nb_rating
