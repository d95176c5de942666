WITH offers AS MATERIALIZED ($maintenance_offers)
SELECT * FROM offers o
WHERE NOT EXISTS (
    FROM offers f
    WHERE f.load_run < o.load_run AND f.bike_serial_number = o.bike_serial_number
        AND f.station_name = o.station_name AND f.date = o.date AND f.duration_days = o.duration_days
)
