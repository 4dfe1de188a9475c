SELECT sha256(content) AS file_hash, count(*) AS copies, octet_length(content) AS content_bytes,
       octet_length(content) * (count(*) - 1) AS wasted_bytes, first(name ORDER BY created_at, name) AS keep_name
FROM lake_objects
GROUP BY content
HAVING count(*) > 1
