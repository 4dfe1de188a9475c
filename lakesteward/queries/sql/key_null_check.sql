WITH counts AS (
    SELECT 'all_fiscal_years' AS table_name, count(*) AS n, count(COLUMNS('^(hash|year|company|processed_at)$'))
    FROM all_fiscal_years
    UNION ALL
    SELECT 'financials' AS table_name, count(*) AS n, count(COLUMNS('^(hash|year|company|processed_at)$'))
    FROM financials
    UNION ALL
    SELECT 'environmental' AS table_name, count(*) AS n, count(COLUMNS('^(hash|year|company|processed_at)$'))
    FROM environmental
    UNION ALL
    SELECT 'social_dei' AS table_name, count(*) AS n, count(COLUMNS('^(hash|year|company|processed_at)$'))
    FROM social_dei
    UNION ALL
    SELECT 'sales_drinks' AS table_name, count(*) AS n, count(COLUMNS('^(hash|year|company|processed_at)$'))
    FROM sales_drinks
)
SELECT table_name, column_name, non_null_rows, n - non_null_rows AS null_rows,
       non_null_rows > 0 AS passed, non_null_rows > 0 AND non_null_rows = n AS passed_strict
FROM counts UNPIVOT (non_null_rows FOR column_name IN (hash, year, company, processed_at))
