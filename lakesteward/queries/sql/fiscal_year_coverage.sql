SELECT lower(trim(company, ' ')) AS company_key, count(DISTINCT year) AS years_present, min(year) AS first_year,
       max(year) AS last_year, coalesce(max(year) - min(year) + 1 - count(DISTINCT year), 0) AS missing_years,
       coalesce(max(year) >= 2025, false) AS passed
FROM (SELECT company, year FROM all_fiscal_years UNION ALL SELECT company, NULL FROM company_ledgers)
WHERE company IS NOT NULL
GROUP BY ALL
