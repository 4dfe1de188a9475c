WITH rules(prefix, max_days) AS (
    VALUES ('incoming', 7), ('processed/pdfs', 365), ('processed/excel', 180), ('snapshots', 30)
)
SELECT name, prefix, max_days::BIGINT AS max_days, created_at
FROM lake_objects JOIN rules ON starts_with(name, prefix || '/')
WHERE created_at < TIMESTAMP '2026-03-01' - to_days(max_days)
