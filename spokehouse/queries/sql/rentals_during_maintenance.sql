SELECT rental_id, bike_serial_number, date, count(*) AS jobs, min(maintenance_id) AS first_maintenance_id,
    bool_and(date_end IS NULL) AS only_open_jobs
FROM ($rides) JOIN maintenance USING (bike_serial_number)
WHERE date >= date_start AND (date_end IS NULL OR date <= date_end)
GROUP BY 1, 2, 3
