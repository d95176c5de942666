SELECT day::DATE AS date, bike_type, bike_status, count(*) AS bikes
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
JOIN ($dim_bikes_history)
    ON coalesce(valid_from::DATE, '-infinity') <= day AND day < coalesce(valid_to::DATE, 'infinity')
GROUP BY 1, 2, 3
