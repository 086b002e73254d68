WITH fetched AS (SELECT DISTINCT endpoint, meta_osm_id FROM $logs WHERE created_at >= TIMESTAMP '2025-06-01')
SELECT meta_osm_id, min(osm_name) AS osm_name, row_number() OVER (ORDER BY meta_osm_id) AS ranking
FROM $matched_restaurants ANTI JOIN (FROM fetched WHERE endpoint = 'tripadvisor_search') USING (meta_osm_id)
WHERE meta_osm_id IS NOT NULL
GROUP BY meta_osm_id
QUALIFY ranking <= 2375 - (
    SELECT greatest(
        count(*) FILTER (endpoint = 'tripadvisor_search'), count(*) FILTER (endpoint = 'tripadvisor_details')
    )
    FROM fetched
)
