WITH ridden AS (
    SELECT known_station AS station, month(date)::INT AS m, count(*) AS n, sum(minutes) AS total
    FROM ($reported_rides) GROUP BY 1, 2
), repaired AS (
    SELECT station_name AS station, month(date)::INT AS m, count(*) AS n, sum(duration_days) AS total
    FROM ($fact_maintenance_load) GROUP BY 1, 2
)
SELECT coalesce(r.station, j.station) AS station_name, coalesce(r.m, j.m) AS month,
    coalesce(r.n, 0) AS rentals, coalesce(r.total, 0)::BIGINT AS minutes,
    coalesce(j.n, 0) AS jobs, coalesce(j.total, 0)::BIGINT AS repair_days,
    100 * coalesce(j.n, 0) / r.n AS jobs_per_100_rentals
FROM ridden r
FULL JOIN repaired j ON r.station IS NOT DISTINCT FROM j.station AND r.m = j.m
