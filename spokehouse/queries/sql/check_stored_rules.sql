WITH texts AS (
    UNPIVOT (SELECT 'users' AS table_name, COLUMNS(*)::VARCHAR FROM users
        UNION ALL BY NAME SELECT 'bike_types' AS table_name, COLUMNS(*)::VARCHAR
        FROM bike_types
        UNION ALL BY NAME SELECT 'bikes' AS table_name, COLUMNS(*)::VARCHAR
        FROM bikes
        UNION ALL BY NAME SELECT 'stations' AS table_name, COLUMNS(*)::VARCHAR
        FROM stations
        UNION ALL BY NAME SELECT 'rentals' AS table_name, COLUMNS(*)::VARCHAR
        FROM rentals
        UNION ALL BY NAME SELECT 'maintenance' AS table_name, COLUMNS(*)::VARCHAR
        FROM maintenance
        UNION ALL BY NAME SELECT 'payments' AS table_name, COLUMNS(*)::VARCHAR
        FROM payments
        UNION ALL BY NAME SELECT 'feedbacks' AS table_name, COLUMNS(*)::VARCHAR
        FROM feedbacks)
    ON * EXCLUDE (table_name) INTO NAME column_name VALUE value
)
SELECT table_name, column_name, row_count AS rows_checked, if(required IS NOT FALSE, null_count, 0) AS missing,
    count(*) FILTER (length(rtrim(value, ' ')) > max_length) AS too_long,
    count(*) FILTER (column_name = 'rate' AND value NOT IN ('1', '2', '3', '4', '5')) AS not_allowed
FROM ($source_import)
LEFT JOIN ($upload_columns) USING (table_name, column_name)
LEFT JOIN texts USING (table_name, column_name)
GROUP BY 1, 2, 3, 4
