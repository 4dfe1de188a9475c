WITH backups AS (
    SELECT dataset, name[:-9] AS stem, try_strptime(name[-8:], '%Y%m%d')::DATE AS day, size_bytes
    FROM table_metadata WHERE regexp_matches(name, '\d{8}$')
)
SELECT table_id, count(DISTINCT day) AS snapshot_days, max(day) AS last_snapshot,
       coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) AS missing_days,
       coalesce(max(day) >= '2026-02-28', false) AS up_to_date,
       coalesce(sum(b.size_bytes) FILTER (day < DATE '2026-03-01' - 30), 0)::BIGINT AS old_bytes
FROM table_metadata t LEFT JOIN backups b ON b.dataset = t.dataset || '_snapshots' AND b.stem = t.name || '_snap_'
WHERE t.name IN ('FiscalYear', 'Financials', 'Region', 'Environmental', 'Social_DEI', 'Governance', 'Brands',
                 'Sales_Drinks')
GROUP BY table_id
