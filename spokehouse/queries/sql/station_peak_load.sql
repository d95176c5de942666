WITH steps AS (
    SELECT station_name, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step
    FROM rentals WHERE end_time > start_time
), levels AS (
    SELECT station_name, instant, sum(sum(step)) OVER station AS level,
        epoch_us(lead(instant) OVER station) - epoch_us(instant) AS micros
    FROM steps
    GROUP BY 1, 2
    WINDOW station AS (PARTITION BY station_name ORDER BY instant)
)
SELECT station_name, capacity, coalesce(max(level), 0)::BIGINT AS peak_out,
    first(instant ORDER BY level DESC, instant) AS peak_at,
    (coalesce(sum(micros) FILTER (level > capacity AND level > 0), 0)::BIGINT * 0.000001)::DECIMAL(26, 6)
        AS seconds_over_capacity
FROM stations LEFT JOIN levels USING (station_name) GROUP BY 1, 2
