-- The upload format: each table's fields by position, with type, length limit, whether required, and parent table.
SELECT * FROM (VALUES
    ('users', 1, 'user_phone', 'text', 12, true, NULL),
    ('users', 2, 'user_name', 'text', 40, true, NULL),
    ('users', 3, 'email', 'text', 100, false, NULL),
    ('users', 4, 'registration_date', 'date', NULL, true, NULL),
    ('users', 5, 'birth_date', 'date', NULL, true, NULL),
    ('bike_types', 1, 'bike_type', 'text', 50, true, NULL),
    ('bike_types', 2, 'hourly_rate', 'money', NULL, true, NULL),
    ('bikes', 1, 'bike_serial_number', 'bigint', NULL, true, NULL),
    ('bikes', 2, 'bike_type', 'text', 50, true, 'bike_types'),
    ('bikes', 3, 'bike_model', 'text', 50, true, NULL),
    ('bikes', 4, 'bike_status', 'text', 11, true, NULL),
    ('stations', 1, 'station_name', 'text', 255, true, NULL),
    ('stations', 2, 'station_location', 'text', 255, true, NULL),
    ('stations', 3, 'capacity', 'int', NULL, true, NULL),
    ('rentals', 1, 'rental_id', 'bigint', NULL, true, NULL),
    ('rentals', 2, 'user_phone', 'text', 12, true, 'users'),
    ('rentals', 3, 'bike_serial_number', 'bigint', NULL, true, 'bikes'),
    ('rentals', 4, 'station_name', 'text', 255, true, 'stations'),
    ('rentals', 5, 'start_time', 'timestamp', NULL, true, NULL),
    ('rentals', 6, 'end_time', 'timestamp', NULL, false, NULL),
    ('rentals', 7, 'total_price', 'money', NULL, false, NULL),
    ('maintenance', 1, 'maintenance_id', 'bigint', NULL, true, NULL),
    ('maintenance', 2, 'bike_serial_number', 'bigint', NULL, true, 'bikes'),
    ('maintenance', 3, 'station_name', 'text', 255, true, 'stations'),
    ('maintenance', 4, 'job_description', 'text', NULL, true, NULL),
    ('maintenance', 5, 'date_start', 'date', NULL, true, NULL),
    ('maintenance', 6, 'date_end', 'date', NULL, false, NULL),
    ('maintenance', 7, 'job_cost', 'money', NULL, true, NULL),
    ('payments', 1, 'payment_id', 'bigint', NULL, true, NULL),
    ('payments', 2, 'rental_id', 'bigint', NULL, true, 'rentals'),
    ('payments', 3, 'amount', 'money', NULL, true, NULL),
    ('payments', 4, 'payment_time', 'timestamp', NULL, true, NULL),
    ('payments', 5, 'payment_method', 'text', 50, true, NULL),
    ('feedbacks', 1, 'feedback_id', 'bigint', NULL, true, NULL),
    ('feedbacks', 2, 'rental_id', 'bigint', NULL, true, 'rentals'),
    ('feedbacks', 3, 'user_phone', 'text', 12, true, 'users'),
    ('feedbacks', 4, 'rate', 'int', NULL, false, NULL),
    ('feedbacks', 5, 'comment_text', 'text', NULL, false, NULL)
) AS declared(table_name, field_no, column_name, kind, max_length, required, parent)
