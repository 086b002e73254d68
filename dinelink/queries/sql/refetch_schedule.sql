SELECT
    meta_osm_id,
    max(created_at) AS last_fetch,
    row_number() OVER (ORDER BY last_fetch NULLS FIRST, meta_osm_id) AS queue_position,
    (queue_position + 4999) // 5000 AS run_number
FROM $matched_restaurants LEFT JOIN google_responses USING (meta_osm_id)
WHERE meta_osm_id IS NOT NULL
GROUP BY meta_osm_id
