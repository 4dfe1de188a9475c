WITH RECURSIVE entries AS (
    SELECT file_name, file_hash, processed_at FROM file_hashes WHERE file_hash IS NOT NULL
    UNION SELECT file_name, file_hash, processed_at FROM company_ledgers WHERE file_hash IS NOT NULL
),
links AS (
    SELECT DISTINCT a.file_hash AS one, b.file_hash AS other
    FROM entries a JOIN entries b USING (file_name) WHERE file_name <> ''
),
relatives(file_hash, relative) AS (
    SELECT file_hash, file_hash FROM entries
    UNION SELECT r.file_hash, l.other FROM relatives r JOIN links l ON l.one = r.relative
)
SELECT r.file_hash, min(r.relative) AS family_id, count(DISTINCT r.relative) AS family_size,
       first(r.relative ORDER BY e.processed_at DESC, r.relative DESC) AS latest_hash
FROM relatives r JOIN entries e ON e.file_hash = r.relative
GROUP BY r.file_hash
