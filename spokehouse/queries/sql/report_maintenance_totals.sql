WITH jobs AS (
    SELECT quarter(date_start)::INT AS quarter, s.station_name, b.bike_serial_number, date_end - date_start AS days
    FROM maintenance m
    LEFT JOIN bikes b ON b.bike_serial_number = m.bike_serial_number
    LEFT JOIN stations s ON s.station_name = m.station_name
    WHERE year(date_start) = 2024
)
SELECT ['quarter_station', 'quarter', 'station', 'year'][grouping(quarter, station_name) + 1] AS grain,
    quarter, station_name, count(*) AS jobs, count(DISTINCT bike_serial_number) AS bikes,
    sum(days)::BIGINT AS repair_days
FROM jobs GROUP BY CUBE (quarter, station_name)
