WITH series AS (
    SELECT hash, year, max(processed_at) AS revised_at,
           list(carbon_emissions ORDER BY processed_at DESC, carbon_emissions DESC) AS newest
    FROM (SELECT DISTINCT * FROM environmental) WHERE hash IS NOT NULL AND year IS NOT NULL GROUP BY ALL
),
revised AS (
    SELECT hash, year, newest[1] AS new_val, newest[2] AS old_val, revised_at
    FROM series WHERE newest[1] <> newest[2] AND -1 NOT IN (newest[1], newest[2])
)
SELECT e.* REPLACE (coalesce(new_val, carbon_emissions) AS carbon_emissions,
                    if(new_val IS NULL, last_updated_at, TIMESTAMP '2026-03-01') AS last_updated_at)
FROM (SELECT DISTINCT * FROM environmental) e LEFT JOIN revised r ON e.hash = r.hash AND e.year = r.year
