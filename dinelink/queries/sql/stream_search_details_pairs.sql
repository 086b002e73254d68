WITH calls AS (
    SELECT *, json_extract_string($document, '$.data[0].location_id') AS first_hit FROM $usable_calls
)
SELECT
    s.call_id AS search_call_id,
    d.call_id AS details_call_id,
    meta_osm_id,
    d.location_id,
    s.created_at AS searched_at,
    d.created_at AS detailed_at,
    regexp_extract_all(d.response, '"rating":\s*"([0-9.]+)', 1)[1]::DOUBLE AS rating
FROM calls s JOIN calls d USING (meta_osm_id)
WHERE s.endpoint = 'tripadvisor_search'
    AND d.endpoint = 'tripadvisor_details'
    AND d.location_id = s.first_hit
    AND d.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 10 MINUTES
