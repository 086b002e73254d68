SELECT
    zoom,
    least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
    count(*) AS restaurants,
    count(*) FILTER (grade BETWEEN 1 AND 5) AS graded,
    count(*) FILTER (grade BETWEEN 3 AND 5) AS poor,
    avg(grade) FILTER (grade BETWEEN 1 AND 5) AS mean_grade
FROM (SELECT geo_osm.*, app_code_synthese_eval_sanit AS grade, unnest([6, 10, 14]) AS zoom FROM $matched_restaurants)
WHERE lat BETWEEN -85 AND 85
GROUP BY ALL
