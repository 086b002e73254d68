SELECT
    CASE grouping(reg_code, dep_code) WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'all' END AS area_level,
    reg_code,
    dep_code,
    count(*) AS inspection_rows,
    count(geores) AS located,
    count(*) FILTER (near_venue) AS near_venue,
    count(*) FILTER (matched) AS matched_rows,
    matched_rows / nullif(inspection_rows, 0) AS match_rate
FROM $inspection_outcomes
GROUP BY ROLLUP (reg_code, dep_code)
