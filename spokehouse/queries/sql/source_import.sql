WITH counted AS (
    SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM users
    UNION ALL BY NAME SELECT 'bike_types' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bike_types
    UNION ALL BY NAME SELECT 'bikes' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bikes
    UNION ALL BY NAME SELECT 'stations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM stations
    UNION ALL BY NAME SELECT 'rentals' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM rentals
    UNION ALL BY NAME SELECT 'maintenance' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM maintenance
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
    UNION ALL BY NAME SELECT 'feedbacks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM feedbacks
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count
FROM (UNPIVOT counted ON * EXCLUDE (table_name, row_count))
