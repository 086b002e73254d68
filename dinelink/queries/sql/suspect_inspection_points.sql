WITH
centres AS (
    SELECT DISTINCT ON (com_code) com_code, {lon: floor(lon * 100) / 100, lat: floor(lat * 100) / 100} AS b
    FROM $distinct_venues
    WHERE lon IS NOT NULL
    GROUP BY com_code, b
    ORDER BY count(*) DESC, b
),
points AS (
    SELECT com_code, geores.lon, geores.lat, count(*) AS inspection_rows, count(DISTINCT adresse_2_ua) AS addresses
    FROM $restaurant_inspections
    WHERE geores IS NOT NULL
    GROUP BY ALL
),
measured AS (
    SELECT points.*, [$metres > 20000 FOR a IN [{lon: lon, lat: lat}, {lon: lat, lat: lon}]] AS outside
    FROM points LEFT JOIN centres USING (com_code)
)
SELECT
    * EXCLUDE (outside),
    CASE
        WHEN lon = 0 AND lat = 0 THEN 'zero'
        WHEN outside[1] AND NOT outside[2] AND abs(lon) <= 90 THEN 'swapped'
        WHEN outside[1] THEN 'outside_town'
        WHEN addresses > 40 THEN 'shared'
    END AS suspicion
FROM measured
WHERE suspicion IS NOT NULL
