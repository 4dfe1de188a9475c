WITH texts AS (
    SELECT 'social_dei.notes' AS source_column, list(notes) AS texts FROM social_dei
    UNION ALL SELECT 'extracted_metrics.payload', list(payload) FROM extracted_metrics
    UNION ALL SELECT 'file_hashes.file_name', list(file_name) FROM file_hashes
    UNION ALL SELECT 'table_metadata.description', list(description) FROM table_metadata
),
searches AS (
    SELECT *, unnest(['email', 'phone']) AS kind,
           unnest(['[[:alnum:]]@[[:alnum:]-]+\.[[:alnum:]]', '\+(\d[ -]?){8,}\d']) AS pattern
    FROM texts
)
SELECT source_column, kind, coalesce(list_count(texts), 0) AS scanned_rows,
       coalesce(len([text FOR text IN texts IF regexp_matches(text, pattern)]), 0) AS matching_rows,
       if(matching_rows > 0, 'VIOLATION', 'OK') AS status
FROM searches
