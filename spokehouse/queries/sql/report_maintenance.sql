SELECT quarter(date)::INT AS quarter, station_name, count(*) AS jobs, count(DISTINCT bike_serial_number) AS bikes,
    sum(duration_days)::BIGINT AS repair_days
FROM ($fact_maintenance_load) GROUP BY 1, 2
