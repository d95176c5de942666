SELECT file_name, line_no, column_name, problem, raw_value
FROM ($upload_fields)
WHERE problem IN ('too_long', 'out_of_range')
