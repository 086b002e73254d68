WITH sizes (dataset, snapshot_date, row_count, distinct_rows) AS (
    SELECT 'inspection_exports', snapshot_date, count(*), count(DISTINCT e) FROM inspection_exports e GROUP BY ALL
    UNION ALL
    SELECT 'venue_exports', snapshot_date, count(*), count(DISTINCT e) FROM venue_exports e GROUP BY ALL
)
SELECT
    *,
    row_count - lag(row_count) OVER (PARTITION BY dataset ORDER BY snapshot_date) AS row_change,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY dataset) AS is_latest,
    row_count >= if(dataset = 'inspection_exports', 40000, 100000) AS enough_rows
FROM sizes
