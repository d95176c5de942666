SELECT station_name, date_trunc('hour', start_time) AS hour_start, count(*) AS rentals,
    coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue,
    count(*) FILTER (recorded_at > start_time + INTERVAL 24 HOUR) AS late_rentals
FROM rentals GROUP BY 1, 2
