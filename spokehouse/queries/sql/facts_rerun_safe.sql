WITH offers AS MATERIALIZED (
    SELECT 'fact_rentals' AS fact_table, user_phone, bike_serial_number, station_name, date,
        duration_minutes AS duration, load_run
    FROM ($rental_offers)
    UNION ALL
    SELECT 'fact_maintenance', NULL, bike_serial_number, station_name, date, duration_days, load_run
    FROM ($maintenance_offers)
)
SELECT * FROM offers o
WHERE NOT EXISTS (
    FROM offers f
    WHERE f.load_run < o.load_run AND f.fact_table = o.fact_table AND f.date = o.date
        AND f.user_phone IS NOT DISTINCT FROM o.user_phone
        AND f.bike_serial_number IS NOT DISTINCT FROM o.bike_serial_number
        AND f.station_name IS NOT DISTINCT FROM o.station_name AND f.duration IS NOT DISTINCT FROM o.duration
)
