SELECT DISTINCT
    meta_osm_id,
    'searchQuery=' || replace(url_encode(osm_name), '%2F', '/') || '&latLong='
        || array_to_string([$rounded_degrees::DOUBLE::VARCHAR FOR degrees IN [geo_osm.lat, geo_osm.lon]], '%2C')
        || '&language=fr' AS url_query
FROM $matched_restaurants
