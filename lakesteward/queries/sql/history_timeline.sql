WITH spans AS (FROM dim_collection_history WHERE valid_to IS NULL OR valid_to > valid_from),
cuts AS (SELECT DISTINCT collection_name, company, unnest([valid_from, valid_to]) AS cut FROM spans),
periods AS (
    SELECT *, lead(cut) OVER (PARTITION BY collection_name, company ORDER BY cut) AS next_cut
    FROM cuts WHERE cut IS NOT NULL
)
SELECT p.collection_name, p.company, cut AS valid_from, next_cut AS valid_to,
       s.valid_from AS version_from, s.total_files AS version_files
FROM periods p JOIN spans s
  ON s.collection_name = p.collection_name AND s.company IS NOT DISTINCT FROM p.company
 AND s.valid_from <= cut AND coalesce(s.valid_to, 'infinity') > cut
QUALIFY row_number() OVER (PARTITION BY p.collection_name, p.company, cut
                           ORDER BY s.valid_from DESC, s.total_files DESC) = 1
