SELECT file_name, line_no, value::INT AS rate
FROM ($upload_fields)
WHERE problem = 'not_allowed'
