WITH inspections AS $inspection_export_load, venues AS $latest_venue_export
SELECT
    *,
    NULL::DOUBLE AS google_rating,
    NULL::BIGINT AS google_nb_rating,
    NULL::VARCHAR AS google_display_name,
    NULL::DOUBLE AS tripadvisor_rating,
    NULL::BIGINT AS tripadvisor_nb_rating
FROM $matched_restaurants
