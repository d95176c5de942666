SELECT payment_id, p.rental_id, u.user_phone, b.bike_serial_number, s.station_name, payment_time::DATE AS date, amount,
    translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS payment_method
FROM payments p
LEFT JOIN rentals r ON r.rental_id = p.rental_id
LEFT JOIN users u ON u.user_phone = r.user_phone
LEFT JOIN bikes b ON b.bike_serial_number = r.bike_serial_number
LEFT JOIN stations s ON s.station_name = r.station_name
