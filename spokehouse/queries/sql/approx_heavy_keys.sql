WITH held AS (
    SELECT unnest(['user_phone', 'bike_serial_number', 'station_name']) AS column_name,
        unnest([user_phone, bike_serial_number::VARCHAR, station_name]) AS key_value
    FROM rentals
)
SELECT column_name, key_value, count(*) AS rentals_estimate, (SELECT count(*) FROM rentals) AS total_rentals
FROM held GROUP BY 1, 2 HAVING count(*) * 100 >= (SELECT count(*) FROM rentals)
