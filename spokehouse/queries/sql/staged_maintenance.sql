SELECT maintenance_id, b.bike_serial_number, s.station_name, date_start AS date,
    (date_end - date_start)::INT AS duration_days, count(*) OVER bike AS total_bikes_in_maintenance,
    (sum(job_cost) OVER bike)::DECIMAL(20, 2) AS total_maintenance_cost,
    (sum(date_end - date_start) OVER bike)::BIGINT AS total_maintenance_duration
FROM maintenance m
LEFT JOIN bikes b ON b.bike_serial_number = m.bike_serial_number
LEFT JOIN stations s ON s.station_name = m.station_name
WINDOW bike AS (PARTITION BY b.bike_serial_number)
