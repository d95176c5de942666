WITH earned AS (
    SELECT bike_serial_number, count(*) AS rides, sum(total_price) AS income
    FROM rentals
    GROUP BY 1
), spent AS (
    SELECT bike_serial_number, count(*) AS repairs, sum(job_cost) AS outlay
    FROM maintenance
    GROUP BY 1
)
SELECT bike_serial_number, bike_type, coalesce(rides, 0) AS rentals, coalesce(repairs, 0) AS jobs,
    coalesce(income, 0)::DECIMAL(20, 2) AS revenue, coalesce(outlay, 0)::DECIMAL(20, 2) AS repair_cost,
    (revenue - repair_cost)::DECIMAL(20, 2) AS margin,
    rank() OVER (PARTITION BY bike_type ORDER BY margin DESC) AS rank_in_type
FROM bikes
LEFT JOIN earned USING (bike_serial_number)
LEFT JOIN spent USING (bike_serial_number)
