SELECT table_id, name,
       CASE WHEN name IN ('FiscalYear', 'Financials', 'Region', 'Environmental', 'Social_DEI', 'Governance', 'Brands',
                          'Sales_Drinks') THEN 'PUBLIC'
            WHEN name IN ('file_hashes', 'maintenance_log') THEN 'INTERNAL' ELSE 'UNKNOWN' END AS classification,
       row_count, (coalesce(size_bytes, 0) + 5000) // 10000 / 100 AS size_mb,
       coalesce(len(schema_columns), 0) AS schema_fields, modified, coalesce(description, '') AS description
FROM table_metadata
