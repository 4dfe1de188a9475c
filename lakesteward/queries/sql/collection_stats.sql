SELECT collection_name, company, count(*) AS total_files,
       count(DISTINCT string_split(file_name, '_')[1]) AS total_companies, max(file_hash) AS last_hash
FROM company_ledgers
GROUP BY ALL
