WITH recorded AS (
    SELECT file_hash, count(*) AS entries, max(processed_at) AS last_recorded
    FROM file_hashes WHERE file_hash IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT sha256(content) AS file_hash, count(*) FILTER (starts_with(name, 'processed/pdfs/')) AS archived,
           count(*) FILTER (starts_with(name, 'incoming/')) AS incoming
    FROM lake_objects GROUP BY ALL
)
SELECT file_hash, coalesce(entries, 0) AS ledger_rows, coalesce(archived, 0) AS archived_objects,
       coalesce(incoming, 0) AS incoming_objects,
       CASE WHEN entries IS NULL THEN 'unrecorded' WHEN archived > 0 THEN 'ok' WHEN incoming > 0 THEN 'unmoved'
            WHEN last_recorded < TIMESTAMP '2026-03-01' - INTERVAL 365 DAY THEN 'expired' ELSE 'missing' END AS status
FROM recorded FULL JOIN held USING (file_hash)
WHERE entries > 0 OR archived > 0
