WITH names AS (
    SELECT DISTINCT *, list_distinct([clean_name[i:i + 2] FOR i IN range(1, length(clean_name) - 1)]) AS trigrams
    FROM (
        SELECT 'inspection' AS side, com_code, clean_name
        FROM $establishment_status ANTI JOIN $establishment_venue_links USING (siret)
        UNION ALL
        SELECT 'venue', com_code, clean_name FROM $distinct_venues
    )
    WHERE length(clean_name) >= 3
)
SELECT
    com_code,
    a.clean_name AS inspection_name,
    b.clean_name AS venue_name,
    len(list_intersect(a.trigrams, b.trigrams)) / list_unique(a.trigrams || b.trigrams) AS similarity
FROM names a JOIN names b USING (com_code)
WHERE a.side = 'inspection' AND b.side = 'venue' AND similarity >= 0.6
