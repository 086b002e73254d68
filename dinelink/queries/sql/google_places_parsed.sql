SELECT
    meta_osm_id,
    created_at,
    (position - 1)::INTEGER AS place_index,
    place ->> '$.displayName.text' AS display_name,
    place ->> '$.formattedAddress' AS address,
    (place -> '$.location.longitude')::DOUBLE AS lon,
    (place -> '$.location.latitude')::DOUBLE AS lat,
    (place -> '$.rating')::DOUBLE AS rating,
    (place -> '$.userRatingCount')::BIGINT AS rating_count,
    place ->> '$.businessStatus' AS business_status,
    place ->> '$.priceLevel' AS price_level,
    (place -> '$.types')::VARCHAR[] AS place_types,
    json_array_length(place, '$.regularOpeningHours.periods')::INTEGER AS opening_periods
FROM google_responses, unnest(json_extract($document, '$.places[*]')) WITH ORDINALITY AS places (place, position)
