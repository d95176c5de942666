-- The exact columns beside the demand forecast.
WITH days AS (
    SELECT station_name, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS date
    FROM stations
)
SELECT station_name, date, count(*) FILTER (start_time::DATE = date) AS actual_rentals,
    count(*) FILTER (year(start_time) = 2024) / 366 AS baseline
FROM days LEFT JOIN rentals USING (station_name) GROUP BY 1, 2
