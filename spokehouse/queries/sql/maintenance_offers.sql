-- The maintenance facts offered by run 1, which sees what was recorded before 2024-07-01, and by run 2, which sees all.
WITH seen AS (
    SELECT *, 1 AS load_run FROM maintenance WHERE recorded_at < '2024-07-01'
    UNION ALL SELECT *, 2 FROM maintenance
)
SELECT b.bike_serial_number, s.station_name, date_start AS date, (date_end - date_start)::INT AS duration_days,
    count(*) OVER bike AS total_bikes_in_maintenance,
    (sum(job_cost) OVER bike)::DECIMAL(20, 2) AS total_maintenance_cost,
    (sum(date_end - date_start) OVER bike)::BIGINT AS total_maintenance_duration, load_run
FROM seen m
LEFT JOIN bikes b ON b.bike_serial_number = m.bike_serial_number
LEFT JOIN stations s ON s.station_name = m.station_name
WINDOW bike AS (PARTITION BY load_run, b.bike_serial_number)
QUALIFY year(date_start) = 2024
