WITH reports AS (
    SELECT lower(trim(company, ' ')) AS company_key, year, hash, min(processed_at) AS first_loaded,
           last(carbon_emissions ORDER BY processed_at, carbon_emissions) AS new_val
    FROM environmental
    WHERE company IS NOT NULL AND hash IS NOT NULL AND year IS NOT NULL AND processed_at IS NOT NULL
      AND isfinite(carbon_emissions) AND carbon_emissions <> -1
    GROUP BY ALL
)
SELECT company_key, year, hash, lag(hash) OVER w AS previous_hash, lag(new_val) OVER w AS old_val, new_val,
       new_val / nullif(old_val, 0) AS ratio
FROM reports
WINDOW w AS (PARTITION BY company_key, year ORDER BY first_loaded, hash)
QUALIFY new_val <> old_val
