WITH visits AS (
    SELECT bike_serial_number, date_start AS visit_date,
        lag(date_start) OVER (PARTITION BY bike_serial_number ORDER BY date_start) AS previous_visit, count(*) AS jobs
    FROM maintenance GROUP BY 1, 2
)
SELECT v.*, count(rental_id) AS rentals, coalesce(sum(r.minutes), 0)::BIGINT AS minutes
FROM visits v
LEFT JOIN ($rides) r ON r.bike_serial_number = v.bike_serial_number
    AND r.date < visit_date AND r.date >= coalesce(previous_visit, DATE '0001-01-01')
GROUP BY ALL
