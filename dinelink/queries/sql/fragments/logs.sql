-- The three response logs as one.
SELECT 'google_search' AS endpoint, * FROM google_responses
UNION ALL SELECT 'tripadvisor_search', * FROM tripadvisor_searches
UNION ALL SELECT 'tripadvisor_details', * FROM tripadvisor_details
