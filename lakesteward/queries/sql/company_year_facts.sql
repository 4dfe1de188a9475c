WITH figures AS (
    SELECT lower(trim(company, ' ')) AS company_key, * FROM (
        SELECT company, year, processed_at, 'revenue' AS measure, revenue AS figure, currency FROM financials
        UNION ALL SELECT company, year, processed_at, 'carbon', carbon_emissions, NULL FROM environmental
        UNION ALL SELECT company, year, processed_at, 'headcount', headcount, NULL FROM social_dei)
    WHERE company IS NOT NULL AND year IS NOT NULL
),
chosen AS (
    FROM figures WHERE isfinite(figure) AND figure <> -1
    QUALIFY row_number() OVER (PARTITION BY company_key, year, measure
                               ORDER BY processed_at DESC, figure DESC, currency) = 1
),
facts AS (
    SELECT company_key, year, max(figure) FILTER (measure = 'revenue') AS revenue, max(currency) AS currency,
           max(figure) FILTER (measure = 'carbon') AS carbon_emissions,
           (max(figure) FILTER (measure = 'headcount'))::BIGINT AS headcount
    FROM (SELECT DISTINCT company_key, year FROM figures) LEFT JOIN chosen USING (company_key, year)
    GROUP BY ALL
)
SELECT f.*, if(f.revenue > 0, f.carbon_emissions / f.revenue, NULL) AS carbon_intensity,
       if(p.carbon_emissions > 0, f.carbon_emissions / p.carbon_emissions, NULL) AS carbon_trend
FROM facts f LEFT JOIN facts p ON p.company_key = f.company_key AND p.year = f.year - 1
