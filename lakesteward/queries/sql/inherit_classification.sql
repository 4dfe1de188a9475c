WITH RECURSIVE labelled AS (
    SELECT table_id, base_table_id,
       CASE WHEN name IN ('FiscalYear', 'Financials', 'Region', 'Environmental', 'Social_DEI', 'Governance', 'Brands',
                          'Sales_Drinks') THEN 'PUBLIC'
            WHEN name IN ('file_hashes', 'maintenance_log') THEN 'INTERNAL' END AS own
    FROM table_metadata
),
inherited(table_id, class, source_table_id, hops) AS (
    SELECT table_id, own, table_id, 0::BIGINT FROM labelled WHERE own IS NOT NULL
    UNION ALL
    SELECT t.table_id, i.class, i.source_table_id, i.hops + 1
    FROM inherited i JOIN labelled t ON t.base_table_id = i.table_id AND t.own IS NULL
)
SELECT table_id, coalesce(class, 'UNKNOWN') AS classification, source_table_id, hops
FROM labelled LEFT JOIN inherited USING (table_id)
