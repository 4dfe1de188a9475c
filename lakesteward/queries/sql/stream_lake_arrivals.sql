SELECT if(contains(name, '/'), string_split(name, '/')[1], 'root') AS prefix, created_at::DATE AS created_day,
       count(*) AS object_count, count(*) FILTER (ends_with(name, '.pdf')) AS pdf_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM lake_objects
GROUP BY ALL
