WITH files AS (
    SELECT name, created_at, sha256(content) AS digest,
           coalesce(starts_with(name, 'incoming/') AND created_at < '2026-02-22', false) AS expired,
           coalesce(sha256(content) IN (SELECT file_hash FROM file_hashes), false) AS known
    FROM lake_objects
)
SELECT name, CASE WHEN known THEN 'known' WHEN NOT ends_with(name, '.pdf') THEN 'not_pdf' ELSE 'waiting' END AS reason,
       floor((epoch_us(TIMESTAMP '2026-03-01') - epoch_us(created_at)) / 86400e6)::BIGINT AS age_days, expired,
       NOT known AND digest NOT IN (SELECT digest FROM files WHERE NOT expired) AS at_risk
FROM files
WHERE starts_with(name, 'incoming/')
