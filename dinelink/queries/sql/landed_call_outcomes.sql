SELECT
    endpoint,
    created_at::DATE AS call_date,
    CASE
        WHEN endpoint NOT IN ('google_search', 'tripadvisor_search', 'tripadvisor_details') THEN 'unknown_endpoint'
        WHEN status_code IS NULL THEN 'timeout'
        WHEN status_code <> 200 THEN 'error_status'
        WHEN meta_osm_id IS NULL THEN 'no_venue_id'
        WHEN $document IS NULL THEN 'malformed_response'
        ELSE 'usable'
    END AS outcome,
    count(*) AS calls
FROM (SELECT DISTINCT * FROM api_replies)
GROUP BY ALL
