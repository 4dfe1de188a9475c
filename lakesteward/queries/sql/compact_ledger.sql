SELECT file_hash, collection_name, file_name, processed_at,
       count(*) OVER digest AS entries, max(processed_at) OVER digest AS last_processed_at
FROM file_hashes
WHERE file_hash IS NOT NULL
WINDOW digest AS (PARTITION BY file_hash)
QUALIFY row_number() OVER (PARTITION BY file_hash ORDER BY processed_at, collection_name, file_name) = 1
