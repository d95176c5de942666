SELECT start_time::DATE AS date, recorded_at
FROM rentals
UNION ALL SELECT date_start, recorded_at
FROM maintenance
