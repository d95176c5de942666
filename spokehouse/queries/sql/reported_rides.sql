-- The 2024 rentals on available bikes, with user and station blanked where unknown.
SELECT r.*, quarter(r.date)::INT AS quarter, b.bike_type, u.user_phone AS known_phone, s.station_name AS known_station
FROM ($rides) r
JOIN bikes b ON b.bike_serial_number = r.bike_serial_number AND b.bike_status = 'available'
LEFT JOIN users u ON u.user_phone = r.user_phone
LEFT JOIN stations s ON s.station_name = r.station_name
WHERE year(r.date) = 2024
