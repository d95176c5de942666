SELECT table_name, rows_before AS row_count, rows_before AS distinct_ids, 0::BIGINT AS dangling_rows
FROM ($cascade_delete_warehouse)
