SELECT 'gs://raw-pdfs/' || name AS path, 'annual_reports' AS collection_name,
       string_split(name, '/')[-1] AS file_name, sha256(content) AS file_hash,
       coalesce(date_trunc('second', created_at),
                try_strptime(regexp_extract(name, '^processed/pdfs/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')) AS processed_at
FROM lake_objects
WHERE starts_with(name, 'processed/pdfs/') AND ends_with(name, '.pdf')
