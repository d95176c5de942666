-- Table expressions for a WITH clause. Parents are at most three deep, so acceptance settles after three steps.
$upload_judging, step_0 AS (
    FROM eligible ANTI JOIN unstored_parents USING (file_name)
), step_1 AS (
    FROM eligible WHERE file_name NOT IN (
        SELECT p.file_name
        FROM unstored_parents p
        ANTI JOIN step_0 a ON a.table_name = p.parent AND a.key = p.value)
), step_2 AS (
    FROM eligible WHERE file_name NOT IN (
        SELECT p.file_name
        FROM unstored_parents p
        ANTI JOIN step_1 a ON a.table_name = p.parent AND a.key = p.value)
), orphan_files AS (
    SELECT p.file_name
    FROM unstored_parents p
    ANTI JOIN step_2 a ON a.table_name = p.parent AND a.key = p.value
), added AS MATERIALIZED (
    FROM eligible ANTI JOIN orphan_files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY file_name) = 1
)
