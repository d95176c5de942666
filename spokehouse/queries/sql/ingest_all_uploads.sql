WITH $full_ingest_judging
SELECT file_name, split_part(file_name, '/', 1) AS table_name, count(*) FILTER (line_no <> 1) AS records,
    CASE WHEN file_name IN (FROM bad_files) THEN 'bad_record'
        WHEN file_name IN (FROM clashing_files) THEN 'not_unique'
        WHEN file_name IN (FROM orphan_files) THEN 'orphan' ELSE 'accepted' END AS outcome,
    (SELECT count(*) FROM added WHERE added.file_name = l.file_name) AS rows_added
FROM upload_lines l
WHERE split_part(file_name, '/', 1) IN (SELECT table_name FROM ($upload_columns))
GROUP BY file_name
