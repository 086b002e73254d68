-- Goes through the ambiguous links one by one, best first; the others can't be in anyone's way.
WITH RECURSIVE
links AS $establishment_venue_links,
contested AS (
    SELECT siret, meta_osm_id,
        row_number() OVER (ORDER BY same_siret DESC, name_distance, round(metres * 100), siret, meta_osm_id) AS step
    FROM links
    WHERE venues_of_siret > 1 OR sirets_of_venue > 1
),
walk (step, sirets, ids) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::BIGINT[]
    UNION ALL
    SELECT
        contested.step,
        if(siret IN sirets OR meta_osm_id IN ids, sirets, sirets || [siret]),
        if(siret IN sirets OR meta_osm_id IN ids, ids, ids || [meta_osm_id])
    FROM walk JOIN contested ON contested.step = walk.step + 1
),
lost AS (
    SELECT siret, meta_osm_id FROM contested
    EXCEPT
    SELECT unnest(sirets), unnest(ids) FROM (FROM walk ORDER BY step DESC LIMIT 1)
)
SELECT siret, meta_osm_id, same_siret, name_distance, metres FROM links ANTI JOIN lost USING (siret, meta_osm_id)
