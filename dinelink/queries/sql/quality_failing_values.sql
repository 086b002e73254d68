WITH i AS $staged_inspections_with_raw, v AS $staged_venues_with_raw,
findings (table_name, column_name, rule_name, shown) AS (
    SELECT 'stage_inspections', 'code_postal', 'length', raw.code_postal FROM i WHERE length(code_postal) <> 5
    UNION ALL SELECT 'stage_inspections', 'app_code_synthese_eval_sanit', 'between',
        app_code_synthese_eval_sanit::VARCHAR
        FROM i WHERE app_code_synthese_eval_sanit NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'stage_inspections', 'geores', 'unreadable', hex(wkb) FROM i WHERE geores IS NULL
    UNION ALL SELECT 'stage_venues', 'stars', 'between', raw.stars FROM v WHERE stars NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'stage_venues', 'stars', 'unreadable', raw.stars FROM v WHERE stars IS NULL
    UNION ALL SELECT 'stage_venues', 'meta_osm_id', 'unreadable', raw.meta_osm_id FROM v WHERE meta_osm_id IS NULL
    UNION ALL SELECT 'stage_venues', 'meta_geo_point', 'unreadable', hex(wkb) FROM v WHERE meta_geo_point IS NULL
)
SELECT table_name, column_name, rule_name, regexp_replace(shown, $padding, '', 'g') AS bad_value, count(*) AS failing
FROM findings
WHERE shown IS NOT NULL
GROUP BY ALL
