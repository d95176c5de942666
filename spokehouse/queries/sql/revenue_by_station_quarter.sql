WITH periods AS (
    SELECT s.station_name, year(start_time)::INT AS year, quarter(start_time)::INT AS quarter, count(*) AS rentals,
        count(*) - count(total_price) AS unpriced, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
    FROM rentals r
    LEFT JOIN stations s ON s.station_name = r.station_name
    GROUP BY 1, 2, 3
)
SELECT p.*, e.revenue AS prior_year_revenue,
    p.revenue::DOUBLE / nullif(sum(p.revenue) OVER (PARTITION BY p.year, p.quarter), 0)::DOUBLE AS revenue_share
FROM periods p
LEFT JOIN periods e ON e.station_name IS NOT DISTINCT FROM p.station_name AND e.quarter = p.quarter
    AND e.year = p.year - 1
