WITH
a AS (FROM $establishment_status WHERE lon IS NOT NULL AND name IS NOT NULL),
b AS (SELECT *, $valid_siret AS has_siret FROM $distinct_venues WHERE lon IS NOT NULL AND name IS NOT NULL),
considered AS (
    SELECT $metres AS metres, levenshtein(a.clean_name, b.clean_name) AS edits, a.siret = b.siret AS same, has_siret
    FROM a JOIN b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
),
settings AS (
    SELECT radius_m, unnest([0, 1, 2, 3, 4, 5]) AS max_edits FROM unnest([10, 20, 30, 50, 100]) radii (radius_m)
)
SELECT
    radius_m,
    max_edits,
    count(edits) AS pairs,
    count(*) FILTER (same) AS confirmed,
    count(*) FILTER (NOT same AND has_siret) AS contradicted,
    confirmed / nullif(confirmed + contradicted, 0) AS match_precision,
    confirmed / (SELECT nullif(count(*), 0) FROM a JOIN b USING (siret)) AS match_recall
FROM settings LEFT JOIN considered ON metres <= radius_m AND edits <= max_edits
GROUP BY radius_m, max_edits
