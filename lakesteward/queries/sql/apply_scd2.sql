WITH stats AS (
    SELECT collection_name, company, count(*) AS total_files,
           count(DISTINCT string_split(file_name, '_')[1]) AS total_companies, max(file_hash) AS last_hash
    FROM company_ledgers WHERE collection_name IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (if(is_current, TIMESTAMP '2026-03-01', valid_to) AS valid_to,
                  if(is_current, false, is_current) AS is_current)
FROM dim_collection_history
UNION ALL
SELECT *, TIMESTAMP '2026-03-01', NULL, true FROM stats
