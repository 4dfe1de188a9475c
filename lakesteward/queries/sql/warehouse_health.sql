WITH names AS (
    SELECT unnest(['all_fiscal_years', 'financials', 'environmental', 'social_dei', 'sales_drinks',
                   'file_hashes', 'company_ledgers']) AS table_name
),
loads AS (
    SELECT 'all_fiscal_years' AS source, processed_at FROM all_fiscal_years
    UNION ALL SELECT 'financials', processed_at FROM financials
    UNION ALL SELECT 'environmental', processed_at FROM environmental
    UNION ALL SELECT 'social_dei', processed_at FROM social_dei
    UNION ALL SELECT 'sales_drinks', processed_at FROM sales_drinks
    UNION ALL SELECT 'file_hashes', processed_at FROM file_hashes
    UNION ALL SELECT 'company_ledgers', processed_at FROM company_ledgers
)
SELECT table_name, count(source) AS row_count,
       max(processed_at) FILTER (processed_at <= '2026-03-01') AS last_processed_at,
       count(source) FILTER (processed_at BETWEEN '2026-02-22' AND '2026-03-01') AS recent_rows,
       count(source) FILTER (processed_at IS NULL OR processed_at > '2026-03-01') AS undated_rows,
       recent_rows > 0 AS fresh
FROM names LEFT JOIN loads ON source = table_name
GROUP BY table_name
