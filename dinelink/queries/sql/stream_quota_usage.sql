SELECT
    endpoint,
    call_date,
    count(*) AS new_venues,
    (sum(new_venues) OVER (PARTITION BY endpoint, month ORDER BY call_date))::BIGINT AS month_venues,
    greatest(if(endpoint = 'google_search', 5000, 2375) - month_venues, 0) AS remaining
FROM (
    SELECT endpoint, meta_osm_id, date_trunc('month', created_at) AS month, min(created_at)::DATE AS call_date
    FROM api_replies
    WHERE status_code = 200
        AND meta_osm_id IS NOT NULL
        AND endpoint IN ('google_search', 'tripadvisor_search', 'tripadvisor_details')
    GROUP BY ALL
)
GROUP BY endpoint, month, call_date
