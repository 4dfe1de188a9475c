WITH figures AS (
    SELECT 'environmental' AS table_name, hash, year, processed_at,
           unnest(['carbon_emissions', 'energy_mwh', 'water_m3', 'renewable_pct']) AS measure,
           unnest([carbon_emissions, energy_mwh, water_m3, renewable_pct]) AS figure
    FROM (SELECT DISTINCT * FROM environmental)
    UNION ALL
    SELECT 'financials', hash, year, processed_at, unnest(['revenue', 'net_income', 'total_assets']),
           unnest([revenue, net_income, total_assets])
    FROM (SELECT DISTINCT * FROM financials)
    UNION ALL
    SELECT 'social_dei', hash, year, processed_at, unnest(['headcount', 'women_pct']), unnest([headcount, women_pct])
    FROM (SELECT DISTINCT * FROM social_dei)
),
series AS (
    SELECT table_name, measure, hash, year, list(figure ORDER BY processed_at DESC, figure DESC) AS newest
    FROM figures WHERE hash IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (newest), newest[1] AS new_val, newest[2] AS old_val
FROM series
WHERE newest[1] <> newest[2] AND -1 NOT IN (newest[1], newest[2])
