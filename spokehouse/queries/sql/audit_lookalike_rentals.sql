SELECT min(rental_id) AS first_rental_id, user_phone, bike_serial_number, station_name, date,
    minutes AS duration_minutes,
    count(*) AS rentals, count(DISTINCT start_time) AS distinct_starts,
    min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM ($rides) GROUP BY ALL HAVING count(*) > 1
