WITH mentions AS (
    SELECT file_hash, 'ledger' AS source, processed_at FROM file_hashes
    UNION ALL SELECT hash, 'years', NULL FROM all_fiscal_years
    UNION ALL SELECT hash, 'financials', NULL FROM financials
    UNION ALL SELECT hash, 'environmental', NULL FROM environmental
    UNION ALL SELECT hash, 'social', NULL FROM social_dei
    UNION ALL SELECT hash, 'sales', NULL FROM sales_drinks
)
SELECT file_hash, min(processed_at) AS registered_at, count(*) FILTER (source = 'ledger') AS ledger_rows,
       count(*) FILTER (source = 'years') AS fiscal_year_rows,
       count(*) FILTER (source = 'financials') AS financial_rows,
       count(*) FILTER (source = 'environmental') AS environmental_rows,
       count(*) FILTER (source = 'social') AS social_rows, count(*) FILTER (source = 'sales') AS sales_rows,
       CASE WHEN ledger_rows = 0 THEN 'orphan' WHEN count(DISTINCT source) = 1 THEN 'unextracted'
            WHEN count(DISTINCT source) = 6 THEN 'complete' ELSE 'partial' END AS status
FROM mentions
WHERE file_hash IS NOT NULL
GROUP BY file_hash
