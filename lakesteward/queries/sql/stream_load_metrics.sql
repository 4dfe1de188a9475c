WITH parsed AS MATERIALIZED (
    SELECT DISTINCT extract_id, sheet, extracted_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM extracted_metrics
)
SELECT extract_id, doc ->> 'hash' AS hash, TRY_CAST(doc ->> 'year' AS BIGINT) AS year, doc ->> 'company' AS company,
       TRY_CAST(doc ->> 'carbon_emissions' AS DOUBLE) AS carbon_emissions,
       TRY_CAST(doc ->> 'energy_mwh' AS DOUBLE) AS energy_mwh, TRY_CAST(doc ->> 'water_m3' AS DOUBLE) AS water_m3,
       TRY_CAST(doc ->> 'renewable_pct' AS DOUBLE) AS renewable_pct, extracted_at AS processed_at
FROM parsed
WHERE sheet = 'Environmental'
  AND regexp_full_match(json_extract(doc, 'hash'), '"[0-9a-f]{64}"')
            AND regexp_full_match(doc ->> 'year', '\d{4}')
  AND len([x FOR x IN (doc ->> ['carbon_emissions', 'energy_mwh', 'water_m3', 'renewable_pct'])
           IF NOT regexp_full_match(x, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *')]) = 0
