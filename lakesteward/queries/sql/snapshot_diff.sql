WITH sides AS (
    SELECT hash, year, 'added' AS side FROM (FROM environmental EXCEPT FROM environmental_snap)
    UNION ALL SELECT hash, year, 'removed' FROM (FROM environmental_snap EXCEPT FROM environmental)
    UNION ALL SELECT hash, year, 'both' FROM (FROM environmental_snap INTERSECT FROM environmental)
)
SELECT hash, year, count(*) FILTER (side <> 'added') AS snapshot_rows, count(*) FILTER (side <> 'removed') AS live_rows,
       count(*) FILTER (side = 'added') AS rows_added, count(*) FILTER (side = 'removed') AS rows_removed,
       CASE WHEN snapshot_rows = 0 THEN 'added' WHEN live_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind
FROM sides
GROUP BY hash, year
HAVING rows_added + rows_removed > 0
