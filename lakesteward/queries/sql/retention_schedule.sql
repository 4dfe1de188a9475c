WITH rules(prefix, max_days) AS (
    VALUES ('incoming', 7), ('processed/pdfs', 365), ('processed/excel', 180), ('snapshots', 30)
),
weeks AS (
    SELECT prefix, size_bytes,
           floor((epoch_us(created_at + to_days(max_days))
                  - epoch_us(TIMESTAMP '2026-03-01 03:00')) / 604800e6) + 1 AS n
    FROM lake_objects JOIN rules ON starts_with(name, prefix || '/')
),
dated AS (SELECT *, TIMESTAMP '2026-03-01 03:00' + to_days(7 * if(n < 0, 0, n)::INT) AS purge_at FROM weeks)
SELECT prefix, purge_at, count(*) AS object_count, coalesce(sum(size_bytes), 0)::BIGINT AS freed_bytes,
       (SELECT count(*) FROM dated o
        WHERE o.prefix = d.prefix AND coalesce(o.purge_at, 'infinity') > d.purge_at) AS remaining
FROM dated d
WHERE purge_at IS NOT NULL
GROUP BY prefix, purge_at
