WITH log AS (FROM tripadvisor_searches)
SELECT osm_name, coordinates[1]::DOUBLE AS latitude, coordinates[2]::DOUBLE AS longitude, meta_osm_id, ranking
FROM (
    SELECT *, list_transform([geo_osm.lat, geo_osm.lon], lambda degrees: $rounded_degrees) AS coordinates
    FROM $ranked_unfetched_mart
)
WHERE used + ranking <= 2375
