WITH parsed AS MATERIALIZED (
    SELECT DISTINCT extract_id, sheet, extracted_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM extracted_metrics
),
valid AS (
    SELECT extract_id, doc ->> 'hash' AS hash, TRY_CAST(doc ->> 'year' AS BIGINT) AS year,
           doc ->> 'company' AS company, doc ->> 'currency' AS currency,
           TRY_CAST(doc ->> 'revenue' AS DOUBLE) AS revenue, TRY_CAST(doc ->> 'net_income' AS DOUBLE) AS net_income,
           TRY_CAST(doc ->> 'total_assets' AS DOUBLE) AS total_assets, extracted_at AS processed_at
    FROM parsed
    WHERE sheet = 'Financials'
      AND regexp_full_match(json_extract(doc, 'hash'), '"[0-9a-f]{64}"')
            AND regexp_full_match(doc ->> 'year', '\d{4}')
      AND len([x FOR x IN (doc ->> ['revenue', 'net_income', 'total_assets'])
               IF NOT regexp_full_match(x, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *')]) = 0
),
newest AS (
    SELECT * EXCLUDE (extract_id) FROM valid
    QUALIFY row_number() OVER (PARTITION BY hash, year ORDER BY processed_at DESC, extract_id DESC) = 1
),
winners AS (
    SELECT n.* FROM newest n
    ANTI JOIN financials f ON f.hash = n.hash AND f.year = n.year AND f.processed_at > n.processed_at
)
SELECT * FROM winners
UNION ALL
SELECT f.* FROM financials f ANTI JOIN winners w ON f.hash = w.hash AND f.year = w.year
