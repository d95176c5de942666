WITH known AS (
    SELECT unnest([start_time::DATE, end_time::DATE]) AS date FROM rentals
    UNION ALL SELECT unnest([date_start, date_end]) FROM maintenance
), dates AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known
)
SELECT date, day(date)::INT AS day, month(date)::INT AS month, year(date)::INT AS year, quarter(date)::INT AS quarter,
    isoyear(date)::INT AS iso_year, week(date)::INT AS iso_week, dayname(date) AS day_of_week,
    isodow(date) >= 6 AS is_weekend, date IN (SELECT date FROM ($event_starts)) AS has_events
FROM dates
