WITH merged AS $venue_export_merge
FROM (
    WITH inspections AS $inspection_export_load, venues AS (FROM merged), google_log AS $google_enrichment_run
    FROM (
        WITH google_responses AS (FROM google_log), tripadvisor_logs AS $tripadvisor_enrichment_run
        FROM (
            WITH tripadvisor_details AS (FROM tripadvisor_logs WHERE endpoint = 'tripadvisor_details')
            FROM $restaurant_mart_build
        )
    )
)
