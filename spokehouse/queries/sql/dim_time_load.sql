SELECT DISTINCT date, day(date)::INT AS day, month(date)::INT AS month, year(date)::INT AS year,
    quarter(date)::INT AS quarter, rpad(dayname(date), 9, ' ') AS day_of_week, isodow(date) IN (5, 6) AS is_weekend
FROM ($event_starts)
