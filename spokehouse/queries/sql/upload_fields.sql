-- One row per field of each well-formed record, and one with field_no 0 per malformed record.
-- value is the field's typed value as text; problem is null if the field is sound.
WITH declared AS ($upload_columns), records AS MATERIALIZED (
    SELECT file_name, line_no, line_text, table_name,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') AND len(fields) = width AS well_formed
    FROM upload_lines
    JOIN (SELECT table_name, count(*) AS width FROM declared GROUP BY 1) ON table_name = split_part(file_name, '/', 1)
    WHERE line_no <> 1
), texts AS (
    SELECT file_name, line_no, declared.*, fields[field_no] AS field,
        CASE WHEN starts_with(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            ELSE nullif(field, '') END AS raw_value
    FROM records JOIN declared USING (table_name) WHERE well_formed
), typed AS (
    SELECT *,
        CASE kind
            WHEN 'text' THEN coalesce(left(raw_value, max_length), raw_value)
            WHEN 'int' THEN try_cast(raw_value AS INT)::VARCHAR
            WHEN 'bigint' THEN try_cast(raw_value AS BIGINT)::VARCHAR
            WHEN 'money' THEN try_cast(round(try_cast(regexp_extract(raw_value, '^-?\d+(\.\d{1,3})?')
                AS DECIMAL(30, 3)), 2) AS DECIMAL(10, 2))::VARCHAR
            WHEN 'date' THEN try_strptime(raw_value, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR
            ELSE try_strptime(raw_value, '%Y-%m-%d %H:%M:%S')::VARCHAR END AS value,
        CASE kind
            WHEN 'text' THEN true
            WHEN 'money' THEN regexp_full_match(raw_value, '-?\d+(\.\d+)?')
            WHEN 'date' THEN value IS NOT NULL AND NOT contains(raw_value, '0000')
                AND regexp_full_match(raw_value, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            WHEN 'timestamp' THEN value IS NOT NULL AND NOT contains(raw_value, '0000')
                AND regexp_full_match(raw_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            ELSE regexp_full_match(raw_value, '-?\d+') END AS readable
    FROM texts
)
SELECT file_name, line_no, table_name, field_no, column_name, parent, raw_value, value,
    CASE WHEN raw_value IS NULL THEN CASE WHEN required THEN 'missing' END
        WHEN NOT readable THEN 'unreadable'
        WHEN value IS NULL THEN 'out_of_range'
        WHEN replace(substr(raw_value, max_length + 1), ' ', '') <> '' THEN 'too_long'
        WHEN column_name = 'rate' AND try_cast(value AS INT) NOT BETWEEN 1 AND 5 THEN 'not_allowed' END AS problem
FROM typed
UNION ALL
SELECT file_name, line_no, table_name, 0, NULL, NULL, line_text, NULL, 'malformed'
FROM records
WHERE NOT well_formed
