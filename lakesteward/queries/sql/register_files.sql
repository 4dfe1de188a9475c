SELECT * FROM file_hashes
UNION ALL
SELECT 'annual_reports', string_split(name, '/')[-1], sha256(content), TIMESTAMP '2026-03-01 06:00:00'
FROM lake_objects
WHERE starts_with(name, 'incoming/') AND ends_with(name, '.pdf')
  AND NOT EXISTS (FROM file_hashes l WHERE l.file_hash = sha256(content))
