WITH judged AS (
    SELECT * REPLACE (accepted OR osm_siret = alimconfiance_siret OR alimconfiance_name IS NULL AS accepted)
    FROM $pairs
)
FROM $latest_accepted_pairs
