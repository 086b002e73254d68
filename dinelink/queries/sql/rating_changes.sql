SELECT
    *,
    lag(month_start) OVER months AS previous_month,
    rating - lag(rating) OVER months AS rating_change,
    reviews - lag(reviews) OVER months AS new_reviews
FROM (
    SELECT DISTINCT ON (service, meta_osm_id, month_start)
        service, meta_osm_id, date_trunc('month', created_at)::DATE AS month_start, rating, reviews
    FROM $service_ratings
    WHERE rating IS NOT NULL
    ORDER BY created_at DESC, rating DESC, reviews DESC NULLS LAST
)
WINDOW months AS (PARTITION BY service, meta_osm_id ORDER BY month_start)
