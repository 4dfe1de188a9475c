WITH ordered AS (
    SELECT *, row_number() OVER w AS place, lag(valid_to) OVER w AS earlier_end
    FROM dim_collection_history WINDOW w AS (PARTITION BY collection_name, company ORDER BY valid_from, valid_to)
)
SELECT collection_name, company, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_to < valid_from) AS inverted_rows,
       count(*) FILTER (place > 1 AND (earlier_end IS NULL OR earlier_end > valid_from)) AS overlap_count,
       count(*) FILTER (valid_from > earlier_end + INTERVAL 60 SECOND) AS gap_count,
       current_rows <= 1 AND inverted_rows + overlap_count + gap_count = 0 AS healthy
FROM ordered
GROUP BY collection_name, company
