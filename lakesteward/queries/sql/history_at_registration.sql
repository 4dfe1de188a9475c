WITH entries AS (SELECT *, row_number() OVER () AS entry FROM company_ledgers)
SELECT l.* EXCLUDE (entry), h.valid_from AS version_from, h.total_files AS version_files
FROM entries l LEFT JOIN dim_collection_history h
  ON h.collection_name = l.collection_name AND h.company = l.company
 AND h.valid_from <= l.processed_at AND coalesce(h.valid_to, 'infinity') > l.processed_at
QUALIFY row_number() OVER (PARTITION BY entry ORDER BY h.valid_from DESC, h.total_files DESC) = 1
