SELECT rental_id, known_phone AS user_phone, bike_serial_number, known_station AS station_name, date,
    minutes AS duration_minutes, total_price
FROM ($reported_rides)
