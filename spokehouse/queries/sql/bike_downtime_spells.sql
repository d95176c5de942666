WITH spans AS (
    SELECT *, coalesce(date_end, DATE '2025-03-31') AS last_date
    FROM maintenance
    WHERE last_date >= date_start
), covered AS (
    SELECT DISTINCT bike_serial_number, unnest(generate_series(date_start, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM spans
), runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY bike_serial_number ORDER BY date))::INT AS run
    FROM covered
), spells AS (
    SELECT bike_serial_number, min(date) AS spell_start, max(date) AS spell_end, count(*)::INT AS spell_days
    FROM runs GROUP BY bike_serial_number, run
)
SELECT spells.*, count(*) AS jobs, sum(job_cost)::DECIMAL(20, 2) AS repair_cost,
    bool_or(date_end IS NULL) AS has_open_job
FROM spells
JOIN spans USING (bike_serial_number)
WHERE date_start BETWEEN spell_start AND spell_end
GROUP BY ALL
