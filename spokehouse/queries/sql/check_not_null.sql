SELECT file_name, line_no, column_name, table_name
FROM ($upload_fields)
WHERE problem = 'missing'
