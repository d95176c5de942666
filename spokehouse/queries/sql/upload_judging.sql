-- Table expressions for a WITH clause: the candidates of files without bad records, the files that repeat
-- a unique value, and the parents that candidates need but that are not stored.
fields AS MATERIALIZED ($upload_fields), stored AS MATERIALIZED ($stored_values),
bad_files AS (SELECT DISTINCT file_name FROM fields WHERE problem IS NOT NULL),
candidates AS MATERIALIZED (
    SELECT table_name, file_name, value AS key, min(line_no) AS line_no
    FROM fields
    ANTI JOIN bad_files USING (file_name)
    ANTI JOIN stored USING (table_name, column_name, value)
    WHERE field_no = 1 GROUP BY ALL
), offered AS MATERIALIZED (
    SELECT * FROM candidates JOIN fields USING (table_name, file_name, line_no)
), clashing_files AS (
    SELECT DISTINCT file_name FROM offered o
    WHERE column_name IN ('email', 'station_location') AND (
        EXISTS (FROM stored s WHERE s.column_name = o.column_name AND s.value = o.value)
        OR EXISTS (FROM offered e WHERE e.column_name = o.column_name AND e.value = o.value
            AND e.key <> o.key AND e.file_name <= o.file_name))
), unstored_parents AS MATERIALIZED (
    SELECT file_name, parent, value FROM offered o
    WHERE parent IS NOT NULL
        AND NOT EXISTS (FROM stored s WHERE s.table_name = o.parent AND s.column_name = o.column_name
            AND s.value = o.value)
), eligible AS MATERIALIZED (
    SELECT table_name, file_name, key, line_no, list(value ORDER BY field_no) AS v
    FROM offered ANTI JOIN clashing_files USING (file_name) GROUP BY ALL
)
