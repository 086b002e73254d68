WITH offered AS $latest_venue_export,
taken AS (
    FROM offered
    WHERE NOT EXISTS (
        SELECT 1 FROM offered SEMI JOIN venues USING (meta_osm_id) GROUP BY meta_osm_id HAVING count(*) > 1
    )
)
SELECT venues.* FROM venues ANTI JOIN taken USING (meta_osm_id)
UNION ALL SELECT taken.* FROM venues JOIN taken USING (meta_osm_id)
UNION ALL SELECT taken.* FROM taken ANTI JOIN venues USING (meta_osm_id)
