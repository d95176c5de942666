WITH $full_ingest_judging, all_keys AS (
    SELECT table_name, key FROM added
    UNION ALL SELECT table_name, value
    FROM stored
    WHERE column_name NOT IN ('email', 'station_location')
), all_bikes AS (
    SELECT bike_serial_number, bike_type, bike_status FROM bikes
    UNION ALL SELECT v[1]::BIGINT, v[2], v[4]
    FROM added
    WHERE table_name = 'bikes'
), all_rentals AS (
    SELECT user_phone, bike_serial_number, station_name, start_time, end_time
    FROM rentals
    UNION ALL SELECT v[2], v[3]::BIGINT, v[4], try_cast(v[5] AS TIMESTAMP), v[6]::TIMESTAMP
    FROM added
    WHERE table_name = 'rentals'
)
SELECT quarter(start_time)::INT AS quarter, s.key AS station_name, count(*) AS rentals, count(DISTINCT u.key) AS riders,
    sum(round((epoch_us(end_time) - epoch_us(start_time)) / 60000000))::BIGINT AS minutes
FROM all_rentals r
JOIN all_bikes USING (bike_serial_number)
LEFT JOIN all_keys u ON u.table_name = 'users' AND u.key = r.user_phone
LEFT JOIN all_keys s ON s.table_name = 'stations' AND s.key = r.station_name
WHERE year(start_time) = 2024 AND bike_status = 'available'
    AND NOT EXISTS (FROM all_bikes WHERE bike_type NOT IN (SELECT key FROM all_keys WHERE table_name = 'bike_types'))
GROUP BY 1, 2
