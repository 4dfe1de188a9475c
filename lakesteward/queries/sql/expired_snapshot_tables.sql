WITH backups AS (
    SELECT table_id, try_strptime(name[-8:], '%Y%m%d')::DATE AS snapshot_day,
           max(snapshot_day) OVER (PARTITION BY dataset, name[:-9]) AS newest_snapshot, size_bytes
    FROM table_metadata WHERE ends_with(dataset, '_snapshots') AND regexp_matches(name, '_snap_\d{8}$')
)
SELECT * FROM backups b
WHERE snapshot_day < DATE '2026-03-01' - 30 AND snapshot_day < newest_snapshot
  AND NOT EXISTS (FROM table_metadata t WHERE t.base_table_id = b.table_id)
