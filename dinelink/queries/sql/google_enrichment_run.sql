FROM google_responses
UNION ALL
SELECT meta_osm_id, response, created_at
FROM $usable_calls SEMI JOIN $google_candidates USING (meta_osm_id)
WHERE endpoint = 'google_search'
