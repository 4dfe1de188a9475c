WITH registered AS (SELECT file_hash, min(processed_at) AS registered_at FROM file_hashes GROUP BY ALL),
loaded AS (SELECT hash AS file_hash, min(processed_at) AS first_loaded_at FROM environmental GROUP BY ALL)
SELECT * FROM registered LEFT JOIN loaded USING (file_hash)
WHERE file_hash IS NOT NULL AND registered_at + INTERVAL 24 HOUR < '2026-03-01'
  AND coalesce(first_loaded_at, 'infinity') > registered_at + INTERVAL 24 HOUR
