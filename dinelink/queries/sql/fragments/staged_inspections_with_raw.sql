-- Every staged inspection with its `raw` row.
SELECT
    *,
    raw.date_inspection::DATE AS date_inspection,
    raw.app_code_synthese_eval_sanit::BIGINT AS app_code_synthese_eval_sanit,
    $point_of_wkb AS geores
FROM (
    SELECT
        regexp_replace(COLUMNS(* EXCLUDE (date_inspection, app_code_synthese_eval_sanit, geores)), $padding, '', 'g'),
        geores AS wkb,
        inspections AS raw
    FROM inspections
)
