WITH parsed AS MATERIALIZED (
    SELECT DISTINCT extract_id, sheet, extracted_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM extracted_metrics
),
figures AS (
    SELECT *, CASE sheet
        WHEN 'Environmental' THEN doc ->> ['carbon_emissions', 'energy_mwh', 'water_m3', 'renewable_pct']
        WHEN 'Financials' THEN doc ->> ['revenue', 'net_income', 'total_assets'] END AS figures
    FROM parsed
),
judged AS (
    SELECT *, CASE
        WHEN sheet IS NULL OR sheet NOT IN ('Environmental', 'Financials') THEN 'unknown_sheet'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (regexp_full_match(json_extract(doc, 'hash'), '"[0-9a-f]{64}"')
            AND regexp_full_match(doc ->> 'year', '\d{4}')) IS NOT TRUE THEN 'bad_key'
        WHEN len([x FOR x IN figures IF NOT regexp_full_match(x, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *')]) > 0
            THEN 'bad_value'
        ELSE 'loaded' END AS status
    FROM figures
)
SELECT extract_id, status, doc ->> 'hash' AS hash, TRY_CAST(doc ->> 'year' AS BIGINT) AS year,
       doc ->> 'company' AS company, TRY_CAST(figures[1] AS DOUBLE) AS main_value
FROM judged WHERE status = 'loaded'
UNION ALL
SELECT extract_id, status, NULL, NULL, NULL, NULL FROM judged WHERE status <> 'loaded'
