SELECT ['quarter_station', 'quarter', 'station', 'year'][grouping(quarter, known_station) + 1] AS grain,
    quarter, known_station AS station_name, count(*) AS rentals, count(DISTINCT known_phone) AS riders,
    sum(minutes)::BIGINT AS minutes
FROM ($reported_rides) GROUP BY CUBE (quarter, known_station)
