WITH series AS (
    SELECT hash, year,
           list(carbon_emissions ORDER BY processed_at DESC, carbon_emissions DESC) AS newest
    FROM (SELECT DISTINCT * FROM environmental) WHERE hash IS NOT NULL AND year IS NOT NULL GROUP BY ALL
),
revised AS (
    SELECT hash, year, newest[1] AS new_val, newest[2] AS old_val
    FROM series WHERE newest[1] <> newest[2] AND -1 NOT IN (newest[1], newest[2])
)
SELECT 'maint_20260301_000000' AS run_id, TIMESTAMP '2026-03-01' AS overwritten_at, e.hash[:8] AS short_hash,
       old_val, new_val, e.*
FROM (SELECT DISTINCT * FROM environmental) e JOIN revised r ON e.hash = r.hash AND e.year = r.year
