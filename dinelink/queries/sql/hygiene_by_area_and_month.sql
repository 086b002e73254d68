SELECT
    dep_code,
    date_trunc('month', date_inspection)::DATE AS month_start,
    count(*) AS inspection_rows,
    count(DISTINCT siret) FILTER $valid_siret AS establishments,
    count(*) FILTER (app_code_synthese_eval_sanit >= 3) AS poor_rows,
    avg(app_code_synthese_eval_sanit) AS mean_grade,
    sum(poor_rows) OVER three_months / sum(inspection_rows) OVER three_months AS poor_share_3m
FROM $restaurant_inspections
WHERE date_inspection IS NOT NULL AND app_code_synthese_eval_sanit BETWEEN 1 AND 5
GROUP BY dep_code, month_start
WINDOW three_months AS (PARTITION BY dep_code ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
