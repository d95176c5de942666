WITH merged AS (
    SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros
    FROM ($rentals_merge_changes)
), totals AS (
    SELECT user_phone, count(*) AS total_rentals_count, round(sum(micros) / 60000000)::BIGINT AS total_rentals_duration,
        sum(total_price)::DECIMAL(20, 2) AS total_rentals_price
    FROM merged GROUP BY 1
)
SELECT rental_id, u.user_phone, r.bike_serial_number, s.station_name, start_time::DATE AS date,
    round(micros / 60000000)::BIGINT AS duration_minutes, t.* EXCLUDE (user_phone)
FROM merged r
JOIN totals t ON t.user_phone = r.user_phone
JOIN bikes b ON b.bike_serial_number = r.bike_serial_number AND b.bike_status = 'available'
LEFT JOIN users u ON u.user_phone = r.user_phone
LEFT JOIN stations s ON s.station_name = r.station_name
WHERE year(start_time) = 2024
