WITH visible AS (
    SELECT *, date_trunc('day', processed_at - INTERVAL 2 HOUR) + INTERVAL 26 HOUR AS since
    FROM company_ledgers WHERE collection_name IS NOT NULL AND processed_at IS NOT NULL
),
versions AS (
    SELECT v.collection_name, v.company, count(*) AS total_files,
           count(DISTINCT string_split(l.file_name, '_')[1]) AS total_companies, max(l.file_hash) AS last_hash,
           v.since AS valid_from
    FROM (SELECT DISTINCT collection_name, company, since FROM visible) v
    JOIN visible l ON l.collection_name = v.collection_name AND l.company = v.company AND l.since <= v.since
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER runs AS valid_to, lead(valid_from) OVER runs IS NULL AS is_current
FROM versions
WINDOW runs AS (PARTITION BY collection_name, company ORDER BY valid_from)
