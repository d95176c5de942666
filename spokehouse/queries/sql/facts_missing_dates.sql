WITH calendar AS (SELECT DISTINCT date FROM ($event_starts) WHERE recorded_at < '2024-07-01')
SELECT 'fact_rentals' AS fact_table, user_phone, bike_serial_number, station_name, c.date,
    duration_minutes AS duration, total_rentals_count AS lifetime_count
FROM ($rental_offers) o LEFT JOIN calendar c ON c.date = o.date
WHERE load_run = 2
UNION ALL
SELECT 'fact_maintenance', NULL, bike_serial_number, station_name, date, duration_days, total_bikes_in_maintenance
FROM ($maintenance_offers) JOIN calendar USING (date)
WHERE load_run = 2
