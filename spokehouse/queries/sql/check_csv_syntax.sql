SELECT file_name, line_no, field_no, problem, raw_value
FROM ($upload_fields)
WHERE problem IN ('malformed', 'unreadable')
