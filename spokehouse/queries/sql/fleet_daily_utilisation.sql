WITH days AS (
    SELECT *,
        unnest(generate_series(start_time::DATE, (end_time - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM rentals
    JOIN bikes USING (bike_serial_number)
    WHERE end_time > start_time
)
SELECT bike_type, midnight::DATE AS date,
    (sum(epoch_us(least(end_time, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(start_time, midnight)))::BIGINT
        * 0.000001)::DECIMAL(26, 6) AS ridden_seconds,
    count(DISTINCT bike_serial_number) AS bikes_used, fleet_size,
    ridden_seconds::DOUBLE / (86400 * fleet_size) AS utilisation
FROM days
JOIN (SELECT bike_type, count(*) AS fleet_size FROM bikes GROUP BY 1) USING (bike_type)
GROUP BY bike_type, midnight, fleet_size
