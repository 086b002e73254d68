SELECT
    endpoint,
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS responses,
    count(DISTINCT meta_osm_id) AS fetched_venues,
    max(created_at) AS last_fetch,
    greatest(if(endpoint = 'google_search', 5000, 2375) - fetched_venues, 0) AS remaining
FROM $logs
GROUP BY endpoint, month_start
