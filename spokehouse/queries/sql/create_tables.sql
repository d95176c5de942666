WITH sizes AS (
    SELECT DISTINCT table_name, row_count FROM ($source_import)
    UNION ALL SELECT table_name, 0 FROM ($warehouse_tables)
)
SELECT 1 AS run_no, table_name, true AS created, 0::BIGINT AS row_count FROM sizes
UNION ALL SELECT 2, table_name, false, row_count FROM sizes
