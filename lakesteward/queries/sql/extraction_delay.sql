WITH loads AS (
    SELECT 'all_fiscal_years' AS table_name, hash, min(processed_at) AS loaded FROM all_fiscal_years GROUP BY hash
    UNION ALL
    SELECT 'financials' AS table_name, hash, min(processed_at) AS loaded FROM financials GROUP BY hash
    UNION ALL
    SELECT 'environmental' AS table_name, hash, min(processed_at) AS loaded FROM environmental GROUP BY hash
    UNION ALL
    SELECT 'social_dei' AS table_name, hash, min(processed_at) AS loaded FROM social_dei GROUP BY hash
    UNION ALL
    SELECT 'sales_drinks' AS table_name, hash, min(processed_at) AS loaded FROM sales_drinks GROUP BY hash
),
registered AS (
    SELECT file_hash AS hash, min(processed_at) AS since FROM file_hashes
    WHERE file_hash IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT *, unnest(['all_fiscal_years', 'financials', 'environmental', 'social_dei', 'sales_drinks']) AS table_name
    FROM registered
),
waits AS (
    SELECT *, epoch_us(loaded) - epoch_us(since) AS micros FROM expected LEFT JOIN loads USING (table_name, hash)
),
months AS (
    SELECT table_name, date_trunc('month', since)::DATE AS month_start, count(*) AS documents,
           count(loaded) AS extracted,
           list_sort(list(micros // 1000000 - (micros % 1000000 < 0)::INT)) AS delays
    FROM waits GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(extracted + 1) // 2] AS median_seconds,
       delays[(extracted * 95 + 99) // 100] AS p95_seconds, delays[extracted] AS max_seconds
FROM months
