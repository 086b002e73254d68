WITH newest AS $newest_answers
FROM (
    WITH
        google_responses AS (FROM newest WHERE endpoint = 'google_search'),
        tripadvisor_details AS (FROM newest WHERE endpoint = 'tripadvisor_details')
    FROM $restaurant_mart_build
)
