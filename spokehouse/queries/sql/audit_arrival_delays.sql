WITH delays AS (
    SELECT 'rentals' AS source_table, (recorded_at::DATE - start_time::DATE)::INT AS days_late
    FROM rentals
    UNION ALL SELECT 'maintenance', (recorded_at::DATE - date_start)::INT
    FROM maintenance
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY source_table, days_late) AS events,
    cume_dist() OVER (PARTITION BY source_table ORDER BY days_late) AS share_arrived
FROM delays
