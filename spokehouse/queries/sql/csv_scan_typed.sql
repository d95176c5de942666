SELECT file_name, line_no, v[1]::BIGINT AS rental_id, v[2] AS user_phone, v[3]::BIGINT AS bike_serial_number,
    v[4] AS station_name, v[5]::TIMESTAMP AS start_time, v[6]::TIMESTAMP AS end_time,
    v[7]::DECIMAL(10, 2) AS total_price
FROM ($sound_records) WHERE table_name = 'rentals'
