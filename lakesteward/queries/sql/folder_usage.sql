WITH levels AS (
    SELECT *, unnest(range(len(parts))) AS depth
    FROM (SELECT string_split(name, '/') AS parts, size_bytes, created_at FROM lake_objects)
)
SELECT if(depth = 0, '', array_to_string(parts[1:depth], '/') || '/') AS folder, depth, count(*) AS object_count,
       count(*) FILTER (depth = len(parts) - 1) AS direct_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       min(created_at) AS oldest_file, max(created_at) AS newest_file
FROM levels
GROUP BY ALL
