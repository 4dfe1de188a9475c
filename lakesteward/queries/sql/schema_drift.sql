WITH entries AS (
    SELECT table_id, unnest(schema_columns) AS entry, generate_subscripts(schema_columns, 1) AS place
    FROM table_metadata
),
fields AS (
    SELECT table_id, lower(entry.field_name) AS field_name, first(entry.field_type ORDER BY place) AS field_type
    FROM entries WHERE entry.field_name IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT t.table_id, m.table_id AS model_id
    FROM table_metadata t JOIN table_metadata m ON m.table_id = 'Reports.' || t.name
    WHERE t.dataset <> 'Reports'
),
expected AS (
    SELECT p.table_id, field_name, field_type, true AS present FROM pairs p JOIN fields f ON f.table_id = model_id
),
actual AS (SELECT table_id, field_name, field_type, true AS present FROM pairs JOIN fields USING (table_id))
SELECT table_id, field_name,
       CASE WHEN e.present IS NULL THEN 'added' WHEN a.present IS NULL THEN 'missing' ELSE 'retyped' END AS drift,
       e.field_type AS expected_type, a.field_type AS actual_type
FROM expected e FULL JOIN actual a USING (table_id, field_name)
WHERE e.present IS NULL OR a.present IS NULL OR e.field_type IS DISTINCT FROM a.field_type
