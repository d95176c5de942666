WITH neighbours AS (
    SELECT bike_serial_number, station_name AS to_station,
        lag(station_name) OVER (PARTITION BY bike_serial_number ORDER BY start_time, rental_id) AS from_station
    FROM rentals
)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT bike_serial_number) AS bikes,
    count(*) / sum(count(*)) OVER (PARTITION BY from_station) AS share
FROM neighbours
WHERE from_station IN (SELECT station_name FROM stations) AND to_station IN (SELECT station_name FROM stations)
GROUP BY 1, 2
