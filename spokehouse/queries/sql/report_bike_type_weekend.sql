SELECT bike_type, quarter, isodow(date) IN (5, 6) AS is_weekend, hourly_rate, count(*) AS rentals,
    count(DISTINCT bike_serial_number) AS bikes, avg(minutes) AS mean_minutes
FROM ($reported_rides) JOIN bike_types USING (bike_type) GROUP BY 1, 2, 3, 4
