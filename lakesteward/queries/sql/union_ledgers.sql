SELECT 'company' AS origin, *, coalesce(file_hash IN (SELECT file_hash FROM file_hashes), false) AS in_both
FROM company_ledgers
UNION ALL
SELECT 'central', NULL, *, coalesce(file_hash IN (SELECT file_hash FROM company_ledgers), false) FROM file_hashes
