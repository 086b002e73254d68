SELECT
    meta_osm_id,
    created_at,
    regexp_extract_all(response, '"rating":\s*([0-9.]+)', 1)[1]::DOUBLE AS google_rating,
    regexp_extract_all(response, '"userRatingCount":\s*([0-9.]+)', 1)[1]::BIGINT AS google_nb_rating,
    regexp_extract_all(response, '(?s)displayName":\s*\{"text": "(.*?)",', 1)[1]
        .replace('\', '\\').replace('"', '\"') AS google_display_name
FROM google_responses
