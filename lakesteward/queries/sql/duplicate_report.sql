WITH counts AS (
    SELECT 'all_fiscal_years' AS table_name, count(*) AS n, count(DISTINCT hash) AS hashes,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM all_fiscal_years)) AS distinct_rows FROM all_fiscal_years
    UNION ALL
    SELECT 'financials' AS table_name, count(*) AS n, count(DISTINCT hash) AS hashes,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM financials)) AS distinct_rows FROM financials
    UNION ALL
    SELECT 'environmental' AS table_name, count(*) AS n, count(DISTINCT hash) AS hashes,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM environmental)) AS distinct_rows FROM environmental
    UNION ALL
    SELECT 'social_dei' AS table_name, count(*) AS n, count(DISTINCT hash) AS hashes,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM social_dei)) AS distinct_rows FROM social_dei
    UNION ALL
    SELECT 'sales_drinks' AS table_name, count(*) AS n, count(DISTINCT hash) AS hashes,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_drinks)) AS distinct_rows FROM sales_drinks
)
SELECT table_name, n AS total_rows, n - hashes AS duplicates_found, n - distinct_rows AS removable_rows FROM counts
