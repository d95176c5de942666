WITH pointers(table_name, row_key, column_name, missing_value) AS (
    SELECT 'bikes', bike_serial_number, 'bike_type', bike_type FROM bikes
    UNION ALL SELECT 'rentals', rental_id, 'user_phone', user_phone FROM rentals
    UNION ALL SELECT 'rentals', rental_id, 'bike_serial_number', bike_serial_number::VARCHAR
    FROM rentals
    UNION ALL SELECT 'rentals', rental_id, 'station_name', station_name
    FROM rentals
    UNION ALL SELECT 'maintenance', maintenance_id, 'bike_serial_number', bike_serial_number::VARCHAR
    FROM maintenance
    UNION ALL SELECT 'maintenance', maintenance_id, 'station_name', station_name
    FROM maintenance
    UNION ALL SELECT 'payments', payment_id, 'rental_id', rental_id::VARCHAR
    FROM payments
    UNION ALL SELECT 'feedbacks', feedback_id, 'rental_id', rental_id::VARCHAR
    FROM feedbacks
    UNION ALL SELECT 'feedbacks', feedback_id, 'user_phone', user_phone
    FROM feedbacks
)
SELECT p.*
FROM pointers p
ANTI JOIN ($stored_values) s ON s.column_name = p.column_name AND s.value = p.missing_value
