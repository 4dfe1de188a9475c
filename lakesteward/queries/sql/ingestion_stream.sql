-- Any name of a content would do; the smallest is the one shown when its copies arrive in one batch.
SELECT sha256(content) AS file_hash, 'annual_reports' AS collection_name, min(string_split(name, '/')[-1]) AS file_name
FROM lake_objects
WHERE starts_with(name, 'incoming/') AND ends_with(name, '.pdf')
  AND NOT EXISTS (FROM file_hashes l WHERE l.file_hash = sha256(content))
GROUP BY sha256(content)
