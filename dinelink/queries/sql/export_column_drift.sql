WITH cells AS (
    SELECT 'inspection_exports' AS dataset, *
    FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date))::VARCHAR FROM inspection_exports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT 'venue_exports', *
    FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date))::VARCHAR FROM venue_exports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
counts AS (
    SELECT
        dataset, snapshot_date, column_name,
        if(column_name IN ('geores', 'meta_geo_point') OR regexp_replace(value, $padding, '', 'g') <> '', value, NULL)
            AS present,
        count(*) AS copies
    FROM cells
    GROUP BY ALL
),
profiles AS (
    SELECT
        dataset, snapshot_date, column_name,
        coalesce(sum(copies) FILTER (present IS NULL), 0)::BIGINT AS missing_rows,
        missing_rows / sum(copies) AS missing_share,
        count(present) AS distinct_values,
        coalesce(max(copies) FILTER (present IS NOT NULL), 0) AS commonest_rows,
        coalesce(list(present) FILTER (present IS NOT NULL), []) AS held
    FROM counts
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT *, lag(held) OVER by_date AS held_before, lag(missing_share) OVER by_date AS previous_missing_share
    FROM profiles
    WINDOW by_date AS (PARTITION BY dataset, column_name ORDER BY snapshot_date)
)
SELECT
    * EXCLUDE (held, held_before, previous_missing_share),
    list_unique(held || held_before)::BIGINT - len(held_before) AS new_values,
    new_values - len(held) + len(held_before) AS lost_values,
    previous_missing_share
FROM compared
