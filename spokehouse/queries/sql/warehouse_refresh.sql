WITH added(load_run, table_name) AS (
    SELECT 1, 'dim_users' FROM users
    UNION ALL SELECT 1, 'dim_bike_types' FROM bike_types
    UNION ALL SELECT 1, 'dim_bikes' FROM bikes
    UNION ALL SELECT 1, 'dim_stations' FROM stations
    UNION ALL SELECT if(min(recorded_at) < '2024-07-01', 1, 2), 'dim_time'
    FROM ($event_starts)
    GROUP BY date
    UNION ALL SELECT load_run, 'fact_rentals' FROM ($fact_rentals_incremental)
    UNION ALL SELECT load_run, 'fact_maintenance'
    FROM ($fact_maintenance_incremental)
), counted AS (
    SELECT *, count(*) AS n FROM added WHERE ($all_types_known) GROUP BY ALL
), cells AS (
    SELECT unnest([1, 2]) AS load_run, table_name FROM ($warehouse_tables)
)
SELECT load_run, table_name, coalesce(n, 0) AS rows_added,
    (sum(coalesce(n, 0)) OVER (PARTITION BY table_name ORDER BY load_run))::BIGINT AS rows_after
FROM cells LEFT JOIN counted USING (load_run, table_name)
