WITH judged AS (
    SELECT 'rentals' AS source_table, start_time::DATE AS date, total_price AS money,
        CASE WHEN year(start_time) <> 2024 THEN 'other_year'
            WHEN bike_status IS NULL THEN 'unknown_bike'
            WHEN bike_status <> 'available' THEN 'bike_not_available'
            WHEN user_name IS NULL OR capacity IS NULL THEN 'loaded_null_key' ELSE 'loaded' END AS outcome
    FROM rentals
    LEFT JOIN bikes USING (bike_serial_number)
    LEFT JOIN users USING (user_phone)
    LEFT JOIN stations USING (station_name)
    UNION ALL
    SELECT 'maintenance', date_start, job_cost,
        CASE WHEN year(date_start) <> 2024 THEN 'other_year'
            WHEN bike_status IS NULL OR capacity IS NULL THEN 'loaded_null_key' ELSE 'loaded' END
    FROM maintenance
    LEFT JOIN bikes USING (bike_serial_number)
    LEFT JOIN stations USING (station_name)
)
SELECT source_table, date_trunc('month', date)::DATE AS month_start, outcome, count(*) AS events,
    coalesce(sum(money), 0)::DECIMAL(20, 2) AS amount
FROM judged GROUP BY 1, 2, 3
