WITH
linked AS (
    SELECT links.siret, grade, brand, cuisine
    FROM $establishment_venue_links links
    JOIN $establishment_status USING (siret)
    JOIN $distinct_venues USING (meta_osm_id)
    WHERE grade BETWEEN 1 AND 5
),
tagged AS (
    SELECT DISTINCT dimension, lower(regexp_replace(piece, $padding, '', 'g')) AS tag, siret, grade
    FROM (
        SELECT *, 'brand' AS dimension, brand AS piece FROM linked
        UNION ALL
        SELECT *, 'cuisine', unnest(string_split(cuisine, ';')) FROM linked
    )
)
SELECT
    dimension,
    tag,
    count(*) AS establishments,
    count(*) FILTER (grade >= 3) AS poor_establishments,
    avg(grade) AS mean_grade
FROM tagged
WHERE tag <> ''
GROUP BY ALL
