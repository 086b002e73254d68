WITH merged AS $venue_export_merge, grown AS $response_log_append
SELECT 1 AS build_number, * FROM $model_sizes
UNION ALL
FROM (
    WITH inspections AS $inspection_export_load,
    venues AS (FROM merged),
    google_responses AS (FROM grown WHERE endpoint = 'google_search'),
    tripadvisor_searches AS (FROM grown WHERE endpoint = 'tripadvisor_search'),
    tripadvisor_details AS (FROM grown WHERE endpoint = 'tripadvisor_details')
    SELECT 2, * FROM $model_sizes
)
