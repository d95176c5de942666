-- The records that each folder adds when it is loaded alone onto the stored tables; v lists their values.
WITH $upload_judging
SELECT * FROM eligible ANTI JOIN unstored_parents USING (file_name)
QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY file_name) = 1
