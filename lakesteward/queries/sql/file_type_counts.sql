SELECT if(contains(name, '.'), lower(string_split(name, '.')[-1]), 'unknown') AS extension, count(*) AS object_count
FROM lake_objects
GROUP BY ALL
