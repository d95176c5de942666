-- Every stored value, as text, of the key and unique columns.
SELECT 'users' AS table_name, 'user_phone' AS column_name, user_phone AS value
FROM users
UNION ALL SELECT 'users', 'email', email FROM users
UNION ALL SELECT 'bike_types', 'bike_type', bike_type FROM bike_types
UNION ALL SELECT 'bikes', 'bike_serial_number', bike_serial_number::VARCHAR
FROM bikes
UNION ALL SELECT 'stations', 'station_name', station_name FROM stations
UNION ALL SELECT 'stations', 'station_location', station_location FROM stations
UNION ALL SELECT 'rentals', 'rental_id', rental_id::VARCHAR FROM rentals
UNION ALL SELECT 'maintenance', 'maintenance_id', maintenance_id::VARCHAR
FROM maintenance
UNION ALL SELECT 'payments', 'payment_id', payment_id::VARCHAR FROM payments
UNION ALL SELECT 'feedbacks', 'feedback_id', feedback_id::VARCHAR FROM feedbacks
