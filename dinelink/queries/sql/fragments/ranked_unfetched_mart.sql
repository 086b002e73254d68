-- The mart rows of the venues that `log` lacks in June 2025, with their rank and the quota `used` so far.
WITH fetched AS (SELECT DISTINCT meta_osm_id FROM log WHERE created_at >= TIMESTAMP '2025-06-01')
SELECT *, rank() OVER (ORDER BY meta_osm_id NULLS FIRST) AS ranking
FROM (
    SELECT *, (SELECT count(*) FROM fetched) AS used
    FROM $restaurant_mart_build ANTI JOIN fetched USING (meta_osm_id)
)
WHERE meta_osm_id IS NOT NULL OR used = 0
