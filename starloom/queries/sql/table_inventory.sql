-- The 17 relations of a complete warehouse with their row counts.
-- uses: silver_load, gold_publish
SELECT 'bronze' AS layer, table_name, 'table' AS table_type, source_rows AS row_count
FROM silver_load
UNION ALL SELECT 'silver', table_name, 'table', row_count FROM silver_load
UNION ALL SELECT 'gold', relation_name, 'table', row_count FROM gold_publish
