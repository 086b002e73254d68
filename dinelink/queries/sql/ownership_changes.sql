WITH homes AS (
    SELECT DISTINCT ON (siret) siret, meta_osm_id
    FROM $establishment_venue_links
    ORDER BY same_siret DESC, name_distance, round(metres * 100), meta_osm_id
),
tenures AS (FROM homes JOIN $establishment_status USING (siret))
SELECT
    meta_osm_id,
    a.siret AS former_siret,
    a.last_date AS former_last_date,
    a.grade AS former_grade,
    b.siret,
    b.first_date,
    b.grade
FROM tenures a
JOIN (SELECT DISTINCT ON (meta_osm_id) * FROM tenures ORDER BY last_date DESC NULLS LAST, siret) b USING (meta_osm_id)
WHERE a.last_date < b.first_date AND NOT $numbers_differ
