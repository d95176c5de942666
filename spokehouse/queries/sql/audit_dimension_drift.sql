WITH compared AS (
    SELECT 'dim_users' AS table_name, user_phone AS natural_key,
        unnest(['user_name', 'email', 'birth_date', 'registration_date']) AS column_name,
        unnest([u.user_name, u.email, u.birth_date::VARCHAR, u.registration_date::VARCHAR]) AS stored_value,
        unnest([c.user_name, c.email, c.birth_date::VARCHAR, c.registration_date::VARCHAR]) AS source_value
    FROM users u
    JOIN ($latest_user_changes) c USING (user_phone)
    WHERE NOT is_deleted
    UNION ALL
    SELECT 'dim_users', user_phone, 'is_deleted', 'false', 'true'
    FROM users JOIN ($latest_user_changes) USING (user_phone) WHERE is_deleted
    UNION ALL
    SELECT 'dim_bikes', bike_serial_number::VARCHAR, unnest(['bike_type', 'bike_model', 'bike_status']),
        unnest([b.bike_type, b.bike_model, b.bike_status]), unnest([c.bike_type, c.bike_model, c.bike_status])
    FROM bikes b JOIN ($latest_bike_changes) c USING (bike_serial_number)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM source_value
