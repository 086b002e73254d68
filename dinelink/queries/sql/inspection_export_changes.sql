WITH
counts AS (SELECT snapshot_date, inspection, count(*) AS copies FROM $inspection_export_rows GROUP BY ALL),
steps AS (
    SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier, snapshot_date AS later
    FROM (SELECT DISTINCT snapshot_date FROM counts)
    QUALIFY earlier IS NOT NULL
)
SELECT
    coalesce(a.later, b.later) AS snapshot_date,
    unnest(coalesce(a.inspection, b.inspection)),
    coalesce(b.copies, 0) AS copies_before,
    coalesce(a.copies, 0) AS copies_after
FROM (FROM steps JOIN counts ON snapshot_date = earlier) b
FULL JOIN (FROM steps JOIN counts ON snapshot_date = later) a
    ON a.later = b.later AND a.inspection IS NOT DISTINCT FROM b.inspection
WHERE a.copies IS DISTINCT FROM b.copies
