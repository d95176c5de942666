-- Every rental with its start date, its exact length in microseconds and its rounded minutes.
SELECT *, start_time::DATE AS date,
    epoch_us(end_time) - epoch_us(start_time) AS micros,
    (sign(micros) * ((abs(micros) + 30000000) // 60000000))::BIGINT AS minutes
FROM rentals
