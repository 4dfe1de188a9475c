WITH counts AS (
    SELECT 'all_fiscal_years' AS table_name, count(*) AS row_count FROM all_fiscal_years
    UNION ALL
    SELECT 'financials' AS table_name, count(*) AS row_count FROM financials
    UNION ALL
    SELECT 'environmental' AS table_name, count(*) AS row_count FROM environmental
    UNION ALL
    SELECT 'social_dei' AS table_name, count(*) AS row_count FROM social_dei
    UNION ALL
    SELECT 'sales_drinks' AS table_name, count(*) AS row_count FROM sales_drinks
)
SELECT table_name, 'Reports_snapshots.' || table_name || '_snap_20260301' AS snapshot_name, row_count,
       'created' AS status
FROM counts
