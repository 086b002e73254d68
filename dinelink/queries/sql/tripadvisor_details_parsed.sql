SELECT
    meta_osm_id,
    created_at,
    details ->> '$.location_id' AS location_id,
    details ->> '$.name' AS name,
    TRY_CAST(details ->> '$.longitude' AS DOUBLE) AS lon,
    TRY_CAST(details ->> '$.latitude' AS DOUBLE) AS lat,
    TRY_CAST(details ->> '$.rating' AS DOUBLE) AS rating,
    TRY_CAST(details ->> '$.num_reviews' AS BIGINT) AS num_reviews,
    CASE WHEN json_type(details, '$.review_rating_count') = 'OBJECT' THEN
        [TRY_CAST(json_extract_string(details, '/review_rating_count/' || stars) AS BIGINT) FOR stars IN range(1, 6)]
    END AS star_counts,
    details ->> '$.price_level' AS price_level,
    [json_extract_string(cuisine, '$.name') FOR cuisine IN (details -> '$.cuisine')::JSON[]] AS cuisines
FROM (SELECT *, $document AS details FROM tripadvisor_details)
