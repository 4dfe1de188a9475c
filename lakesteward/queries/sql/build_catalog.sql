WITH folders AS (
    SELECT if(contains(name, '/'), string_split(name, '/')[1], 'root') AS prefix, count(*) AS objects,
           sum((coalesce(size_bytes, 0) + 500) // 1000) / 1000 AS size_mb
    FROM lake_objects GROUP BY ALL
)
SELECT 'gcs_' || prefix AS catalog_id, 'DATA_LAKE' AS layer, 'gs://raw-pdfs/' || prefix || '/' AS object_name,
       'GCS_PREFIX' AS object_type, 'PUBLIC' AS classification, objects AS row_count, size_mb,
       0::BIGINT AS schema_fields, TIMESTAMP '2026-03-01' AS last_updated, 'Dossier GCS — ' || prefix AS description,
       'data_engineering_team' AS owner
FROM folders
UNION ALL
SELECT 'bq_' || name, 'DATA_WAREHOUSE', 'warehouse.' || table_id, 'BIGQUERY_TABLE',
       CASE WHEN name IN ('FiscalYear', 'Financials', 'Region', 'Environmental', 'Social_DEI', 'Governance', 'Brands',
                          'Sales_Drinks') THEN 'PUBLIC'
            WHEN name IN ('file_hashes', 'maintenance_log') THEN 'INTERNAL' ELSE 'UNKNOWN' END,
       row_count, (coalesce(size_bytes, 0) + 5000) // 10000 / 100, coalesce(len(schema_columns), 0),
       coalesce(modified, TIMESTAMP '2026-03-01'), coalesce(description, ''), 'data_engineering_team'
FROM table_metadata WHERE dataset = 'Reports'
