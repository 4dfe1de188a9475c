WITH figures AS (
    SELECT 'environmental' AS table_name, year,
           unnest(['carbon_emissions', 'energy_mwh', 'water_m3', 'renewable_pct']) AS measure,
           unnest([carbon_emissions, energy_mwh, water_m3, renewable_pct]) AS figure
    FROM environmental
    UNION ALL
    SELECT 'financials', year, unnest(['revenue', 'net_income', 'total_assets']),
           unnest([revenue, net_income, total_assets])
    FROM financials
    UNION ALL
    SELECT 'social_dei', year, unnest(['headcount', 'women_pct']), unnest([headcount, women_pct]) FROM social_dei
    UNION ALL
    SELECT 'sales_drinks', year, unnest(['volume_khl', 'net_sales']), unnest([volume_khl, net_sales]) FROM sales_drinks
)
SELECT table_name, measure, year, count(*) AS total_rows, count(*) - count(figure) AS null_rows,
       count(*) FILTER (figure = -1) AS unavailable_rows, count(usable) AS usable_rows,
       min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value
FROM (SELECT *, if(isfinite(figure) AND figure <> -1, figure, NULL) AS usable FROM figures)
GROUP BY ALL
