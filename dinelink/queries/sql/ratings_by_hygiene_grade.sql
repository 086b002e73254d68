WITH mart AS $mart_with_latest_ratings,
rated (service, grade, rating, reviews) AS (
    SELECT 'google', app_code_synthese_eval_sanit, google_rating, google_nb_rating FROM mart
    UNION ALL
    SELECT 'tripadvisor', app_code_synthese_eval_sanit, tripadvisor_rating, tripadvisor_nb_rating FROM mart
)
SELECT
    service,
    grade,
    count(*) AS restaurants,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    sum(rating * reviews) / nullif(sum(reviews), 0) AS weighted_rating
FROM rated
WHERE rating IS NOT NULL
GROUP BY ALL
