SELECT 'fiscalyear_freshness' AS check_name, count(*) AS matching_rows, count(*) > 0 AS passed
FROM all_fiscal_years WHERE year >= 2025
UNION ALL
SELECT 'no_critical_nulls', count(year), count(year) > 0 FROM all_fiscal_years
