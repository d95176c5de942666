-- The exact columns beside the repair prediction.
SELECT bike_serial_number, count(*) FILTER (date_start < '2024-07-01') AS prior_jobs,
    (SELECT count(*) FROM rentals r WHERE r.bike_serial_number = b.bike_serial_number AND start_time < '2024-07-01')
        AS prior_rentals,
    count(*) FILTER (date_start - DATE '2024-07-01' BETWEEN 0 AND 89) > 0 AS needed_repair
FROM bikes b LEFT JOIN maintenance USING (bike_serial_number) GROUP BY 1
