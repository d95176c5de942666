-- The rental facts offered by run 1, which sees what was recorded before 2024-07-01, and by run 2, which sees all.
WITH seen AS (
    SELECT *, 1 AS load_run FROM ($rides) WHERE recorded_at < '2024-07-01'
    UNION ALL SELECT *, 2 FROM ($rides)
), totalled AS (
    SELECT *, count(*) OVER rider AS total_count, sum(micros) OVER rider AS total_micros,
        sum(total_price) OVER rider AS spend
    FROM seen WINDOW rider AS (PARTITION BY load_run, user_phone)
)
SELECT rental_id, u.user_phone, r.bike_serial_number, s.station_name, r.date, r.minutes AS duration_minutes,
    total_count AS total_rentals_count,
    (sign(total_micros) * ((abs(total_micros) + 30000000) // 60000000))::BIGINT AS total_rentals_duration,
    spend::DECIMAL(20, 2) AS total_rentals_price, load_run, micros
FROM totalled r
JOIN bikes b ON b.bike_serial_number = r.bike_serial_number AND b.bike_status = 'available'
LEFT JOIN users u ON u.user_phone = r.user_phone
LEFT JOIN stations s ON s.station_name = r.station_name
WHERE year(r.date) = 2024
