WITH fields AS MATERIALIZED ($upload_fields), occurrences AS (
    SELECT *, true AS is_stored FROM ($stored_values)
    UNION ALL
    SELECT table_name, column_name, value, false
    FROM fields
    ANTI JOIN (FROM fields WHERE problem IS NOT NULL) USING (file_name, line_no)
    WHERE field_no = 1 OR column_name IN ('email', 'station_location')
)
SELECT table_name, column_name, value AS key_value,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS uploaded_rows
FROM occurrences WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
