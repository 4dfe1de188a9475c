WITH instants AS (
    SELECT hash, year, processed_at, max(carbon_emissions) AS figure FROM environmental
    WHERE hash IS NOT NULL AND year IS NOT NULL AND processed_at IS NOT NULL
      AND isfinite(carbon_emissions) AND carbon_emissions <> -1
    GROUP BY ALL
),
changes AS (
    FROM instants QUALIFY figure IS DISTINCT FROM lag(figure) OVER (PARTITION BY hash, year ORDER BY processed_at)
)
SELECT hash, year, row_number() OVER w AS version_number, figure AS carbon_emissions, processed_at AS valid_from,
       lead(processed_at) OVER w AS valid_to, lead(processed_at) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY hash, year ORDER BY processed_at)
