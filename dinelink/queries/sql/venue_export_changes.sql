WITH
sides AS (SELECT false AS exported, * FROM venues UNION ALL SELECT true, * FROM $latest_venue_export),
ids AS (
    SELECT
        meta_osm_id,
        list(to_json(s)) FILTER (NOT exported) AS stored,
        list(to_json(s)) FILTER (exported) AS offered
    FROM sides s
    WHERE meta_osm_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, [
        name FOR name IN json_keys(stored[1])
        IF name <> 'exported'
            AND json_extract_string(stored[1], name) IS DISTINCT FROM json_extract_string(offered[1], name)
    ] AS differing
    FROM ids
)
SELECT
    meta_osm_id,
    CASE
        WHEN stored IS NULL THEN 'new'
        WHEN offered IS NULL THEN 'vanished'
        WHEN len(stored) > 1 OR len(offered) > 1 THEN 'repeated'
        WHEN len(differing) > 0 THEN 'changed'
    END AS change_type,
    if(change_type = 'changed', list_sort(differing), []) AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
