WITH judged AS (
    SELECT * REPLACE (
        accepted AND (
            osm_siret = alimconfiance_siret OR (length(osm_clean_name) >= 4 AND length(alimconfiance_clean_name) >= 4)
        ) AS accepted
    )
    FROM $pairs
)
FROM $latest_accepted_pairs
