WITH stored AS (
    SELECT DISTINCT meta_osm_id, created_at, json_extract_string($document, '$.location_id') AS location_id
    FROM tripadvisor_details
    WHERE location_id IS NOT NULL
)
SELECT stored.*, first(leads.meta_osm_id ORDER BY leads.created_at DESC, leads.meta_osm_id) AS searched_for
FROM stored
LEFT JOIN $tripadvisor_detail_requests leads
    ON leads.location_id = stored.location_id
    AND leads.created_at BETWEEN stored.created_at - INTERVAL 1 HOUR AND stored.created_at
GROUP BY ALL
HAVING count(*) FILTER (leads.meta_osm_id = stored.meta_osm_id) = 0
