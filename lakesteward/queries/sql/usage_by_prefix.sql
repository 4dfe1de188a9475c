SELECT if(contains(name, '/'), string_split(name, '/')[1], 'root') AS prefix, count(*) AS object_count,
       sum((coalesce(size_bytes, 0) + 500) // 1000) / 1000 AS size_mb
FROM lake_objects
GROUP BY ALL
