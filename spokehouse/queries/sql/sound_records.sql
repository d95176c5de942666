-- The uploaded records without a fault; v lists their values.
SELECT table_name, file_name, line_no::BIGINT AS line_no, list(value ORDER BY field_no) AS v
FROM ($upload_fields) GROUP BY 1, 2, 3 HAVING count(problem) = 0
