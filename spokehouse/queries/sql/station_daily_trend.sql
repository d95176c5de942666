WITH counts AS (
    SELECT station_name, start_time::DATE AS ridden, count(*) AS n
    FROM rentals
    GROUP BY 1, 2
), days AS (
    SELECT station_name, unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM stations
)
SELECT station_name, date, coalesce(sum(n) FILTER (ridden = date), 0)::BIGINT AS rentals,
    coalesce(sum(n) FILTER (ridden BETWEEN date - 6 AND date), 0) / 7 AS mean_7_days,
    coalesce(sum(n) FILTER (ridden BETWEEN DATE '2024-01-01' AND date), 0)::BIGINT AS year_to_date
FROM days LEFT JOIN counts USING (station_name) GROUP BY 1, 2
