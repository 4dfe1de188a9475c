WITH kept AS (
    FROM dim_collection_history
    QUALIFY row_number() OVER (PARTITION BY collection_name, company, valid_from
        ORDER BY valid_to DESC, total_files DESC, total_companies DESC, last_hash DESC, is_current DESC) = 1
),
marked AS (
    SELECT *, total_files IS DISTINCT FROM lag(total_files) OVER w
           OR total_companies IS DISTINCT FROM lag(total_companies) OVER w
           OR last_hash IS DISTINCT FROM lag(last_hash) OVER w
           OR coalesce(valid_from > lag(valid_to) OVER w + INTERVAL 60 SECOND, false) AS starts
    FROM kept WINDOW w AS (PARTITION BY collection_name, company ORDER BY valid_from)
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY collection_name, company ORDER BY valid_from) AS run FROM marked)
SELECT collection_name, company, total_files, total_companies, last_hash, min(r.valid_from) AS valid_from,
       last(r.valid_to ORDER BY r.valid_from) AS valid_to, last(r.is_current ORDER BY r.valid_from) AS is_current,
       count(*) AS merged_rows
FROM runs r
GROUP BY collection_name, company, total_files, total_companies, last_hash, run
