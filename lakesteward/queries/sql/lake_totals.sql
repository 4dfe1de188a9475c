SELECT count(*) AS total_objects, (coalesce(sum(size_bytes), 0) + 5000) // 10000 / 100 AS total_size_mb,
       min(created_at) AS oldest_file, max(created_at) AS newest_file
FROM lake_objects
