WITH damaged AS (
    SELECT DISTINCT hash, year FROM environmental_snap s
    WHERE hash IS NOT NULL AND year IS NOT NULL
      AND (NOT EXISTS (FROM environmental e WHERE e.hash = s.hash AND e.year = s.year)
           OR EXISTS (FROM environmental e
                      WHERE e.hash = s.hash AND e.year = s.year AND e.last_updated_at > '2025-09-01 02:00:00'))
)
SELECT *, false AS restored FROM environmental e
WHERE processed_at > '2025-09-01 02:00:00' OR NOT EXISTS (FROM damaged d WHERE d.hash = e.hash AND d.year = e.year)
UNION ALL
SELECT s.*, true FROM environmental_snap s SEMI JOIN damaged USING (hash, year)
