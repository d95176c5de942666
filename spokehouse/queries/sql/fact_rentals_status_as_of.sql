SELECT rental_id, r.bike_serial_number, coalesce(c.bike_status, b.bike_status) AS status_at_start,
    c.changed_at AS status_changed_at, status_at_start IS NOT DISTINCT FROM 'available' AS qualifies,
    b.bike_status IS NOT DISTINCT FROM 'available' AS qualifies_frozen
FROM rentals r
LEFT JOIN bikes b ON b.bike_serial_number = r.bike_serial_number
LEFT JOIN bike_changes c ON c.bike_serial_number = r.bike_serial_number AND c.changed_at <= r.start_time
WHERE year(start_time) = 2024
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
