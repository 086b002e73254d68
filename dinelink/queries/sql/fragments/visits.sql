-- Each day on which a valid siret was graded, with the worst grade of the day.
SELECT siret, date_inspection, max(app_code_synthese_eval_sanit) AS grade
FROM $restaurant_inspections
WHERE $valid_siret AND date_inspection IS NOT NULL AND app_code_synthese_eval_sanit BETWEEN 1 AND 5
GROUP BY ALL
