SELECT DISTINCT *
FROM api_replies
WHERE endpoint IN ('google_search', 'tripadvisor_search', 'tripadvisor_details')
    AND status_code = 200
    AND meta_osm_id IS NOT NULL
    AND $document IS NOT NULL
