SELECT
    meta_osm_id,
    created_at,
    regexp_extract_all(response, '"rating":\s*"([0-9.]+)', 1)[1]::DOUBLE AS tripadvisor_rating,
    regexp_extract_all(response, '"num_reviews":\s*"([0-9.]+)', 1)[1]::BIGINT AS tripadvisor_nb_rating
FROM tripadvisor_details
