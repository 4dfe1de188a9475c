SELECT 'gs://raw-pdfs/' || name AS path, string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash
FROM lake_objects
WHERE starts_with(name, 'incoming/') AND ends_with(name, '.pdf')
