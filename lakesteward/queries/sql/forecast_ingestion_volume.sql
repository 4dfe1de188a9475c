WITH weeks AS (SELECT company, unnest(range(-52, 0))::INT AS w FROM (SELECT DISTINCT company FROM company_ledgers)),
counts AS (
    SELECT k.company, w, count(DISTINCT file_hash) AS files
    FROM weeks k LEFT JOIN company_ledgers l ON l.company = k.company
     AND processed_at >= TIMESTAMP '2026-03-01' + to_days(7 * w)
     AND processed_at < TIMESTAMP '2026-03-01' + to_days(7 * w + 7)
    GROUP BY ALL
),
lines AS (
    SELECT company, sum(files)::BIGINT AS observed_files, regr_intercept(files, w) AS a, regr_slope(files, w) AS b
    FROM counts GROUP BY ALL
)
SELECT company, DATE '2026-03-01' + 7 * w AS week_start, observed_files,
       if(a + b * w < 0.000001, 0, a + b * w) AS expected_files
FROM (SELECT *, unnest([0, 1, 2, 3]) AS w FROM lines)
