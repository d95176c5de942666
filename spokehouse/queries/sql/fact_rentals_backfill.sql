SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS facts,
    count(*) FILTER (end_time IS NULL) AS open_facts, sum(minutes)::BIGINT AS minutes
FROM ($rides) JOIN bikes USING (bike_serial_number)
WHERE bike_status = 'available' AND (date >= '2024-01-01' OR recorded_at < '2024-01-15')
GROUP BY 1, 2
