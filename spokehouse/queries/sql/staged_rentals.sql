SELECT rental_id, user_phone, b.bike_serial_number, s.station_name, date,
    (micros * 0.000001)::DECIMAL(18, 6) AS duration_seconds, minutes AS duration_minutes,
    count(*) OVER rider AS total_rentals_count,
    round(sum(micros) OVER rider / 60000000)::BIGINT AS total_rentals_duration,
    (sum(total_price) OVER rider)::DECIMAL(20, 2) AS total_rentals_price
FROM ($rides) r
LEFT JOIN bikes b ON b.bike_serial_number = r.bike_serial_number
LEFT JOIN stations s ON s.station_name = r.station_name
WINDOW rider AS (PARTITION BY user_phone)
