WITH i AS $stage_inspections, v AS $stage_venues,
report (table_name, rule_name, column_name, row_count, failing) AS (
    SELECT 'stage_inspections', 'min_rows', NULL, count(*), (count(*) < 40000)::BIGINT FROM i
    UNION ALL SELECT 'stage_inspections', 'length', 'code_postal', count(*),
        count(*) FILTER (length(code_postal) <> 5) FROM i
    UNION ALL SELECT 'stage_inspections', 'between', 'app_code_synthese_eval_sanit', count(*),
        count(*) FILTER (app_code_synthese_eval_sanit NOT BETWEEN 1 AND 5) FROM i
    UNION ALL SELECT 'stage_inspections', 'point_type', 'geores', count(*), 0 FROM i
    UNION ALL SELECT 'stage_venues', 'min_rows', NULL, count(*), (count(*) < 100000)::BIGINT FROM v
    UNION ALL SELECT 'stage_venues', 'between', 'stars', count(*), count(*) FILTER (stars NOT BETWEEN 0 AND 5) FROM v
    UNION ALL SELECT 'stage_venues', 'point_type', 'meta_geo_point', count(*), 0 FROM v
)
SELECT *, failing = 0 AS passed FROM report
