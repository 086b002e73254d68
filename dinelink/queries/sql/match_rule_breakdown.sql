SELECT
    CASE
        WHEN osm_name IS NULL OR alimconfiance_name IS NULL THEN 'missing'
        WHEN length(osm_clean_name) <= 3 AND length(alimconfiance_clean_name) <= 3 THEN 'short'
        WHEN distance_name_label = 0 THEN 'equal'
        WHEN distance_name_label <= 3 THEN 'close'
        ELSE 'far'
    END AS name_evidence,
    CASE osm_siret = alimconfiance_siret WHEN true THEN 'equal' WHEN false THEN 'different' ELSE 'missing' END
        AS siret_evidence,
    count(*) AS pairs,
    avg(metres) AS mean_metres,
    accepted
FROM $pairs
GROUP BY ALL
