SELECT sha256(content) AS file_hash, 'gs://raw-pdfs/' || min(name) AS path,
       string_split(min(name), '/')[-1] AS file_name, count(*) AS copies
FROM lake_objects
WHERE starts_with(name, 'incoming/') AND ends_with(name, '.pdf')
  AND NOT EXISTS (FROM file_hashes l WHERE l.file_hash = sha256(content))
GROUP BY sha256(content)
