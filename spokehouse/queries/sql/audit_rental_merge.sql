WITH compared AS (
    SELECT coalesce(a.rental_id, b.rental_id) AS rental_id,
        CASE WHEN a.rental_id IS NULL THEN 'insert' WHEN b.rental_id IS NULL THEN 'delete' ELSE 'update' END AS change,
        if(change = 'update', concat_ws(',',
            if(a.user_phone <> b.user_phone, 'user_phone', NULL),
            if(a.bike_serial_number <> b.bike_serial_number, 'bike_serial_number', NULL),
            if(a.station_name <> b.station_name, 'station_name', NULL),
            if(a.start_time <> b.start_time, 'start_time', NULL),
            if(a.end_time IS DISTINCT FROM b.end_time, 'end_time', NULL),
            if(a.total_price IS DISTINCT FROM b.total_price, 'total_price', NULL)), '') AS changed_columns,
        (coalesce(b.total_price, 0) - coalesce(a.total_price, 0))::DECIMAL(20, 2) AS revenue_change
    FROM rentals a
    FULL JOIN ($rentals_merge_changes) b ON a.rental_id = b.rental_id
)
FROM compared WHERE change <> 'update' OR changed_columns <> ''
