WITH offers AS MATERIALIZED ($rental_offers)
SELECT * EXCLUDE (micros) FROM offers o
WHERE NOT EXISTS (
    FROM offers f
    WHERE f.load_run < o.load_run AND f.user_phone = o.user_phone AND f.bike_serial_number = o.bike_serial_number
        AND f.station_name = o.station_name AND f.date = o.date AND f.duration_minutes * 60000000 = o.micros
)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY load_run DESC) = 1
