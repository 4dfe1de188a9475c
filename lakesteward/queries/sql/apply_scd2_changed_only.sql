WITH stats AS (
    SELECT collection_name, company, count(*) AS total_files,
           count(DISTINCT string_split(file_name, '_')[1]) AS total_companies, max(file_hash) AS last_hash
    FROM company_ledgers WHERE collection_name IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, is_current AND NOT EXISTS (
        FROM stats s
        WHERE s.collection_name = h.collection_name AND s.company IS NOT DISTINCT FROM h.company
          AND s.total_files = h.total_files AND s.total_companies = h.total_companies
          AND s.last_hash IS NOT DISTINCT FROM h.last_hash) AS closes
    FROM dim_collection_history h
)
SELECT * EXCLUDE (closes) REPLACE (if(closes, TIMESTAMP '2026-03-01', valid_to) AS valid_to,
                                   if(closes, false, is_current) AS is_current)
FROM marked
UNION ALL
SELECT *, TIMESTAMP '2026-03-01', NULL, true FROM stats s
WHERE NOT EXISTS (FROM marked h WHERE h.is_current AND NOT h.closes
                  AND s.collection_name = h.collection_name AND s.company IS NOT DISTINCT FROM h.company)
