SELECT
    endpoint,
    time_bucket(INTERVAL 15 MINUTES, created_at) AS window_start,
    count(*) AS calls,
    count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status_code = 429) AS throttled,
    failed / calls AS failure_rate
FROM (SELECT DISTINCT * FROM api_replies)
GROUP BY endpoint, window_start
