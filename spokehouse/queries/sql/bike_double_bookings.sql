SELECT rental_id, bike_serial_number, max(end_time) OVER earlier AS busy_until,
    ((epoch_us(least(end_time, busy_until)) - epoch_us(start_time)) * 0.000001)::DECIMAL(26, 6) AS overlap_seconds
FROM rentals WHERE end_time > start_time
WINDOW earlier AS (PARTITION BY bike_serial_number ORDER BY start_time, rental_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY start_time < busy_until
