WITH retired AS (
    SELECT bike_serial_number FROM bikes WHERE bike_type = 'Trail Hardtail'
), facts AS (
    SELECT 'fact_rentals' AS table_name, bike_serial_number, station_name, date
    FROM ($fact_rentals_load)
    UNION ALL SELECT 'fact_maintenance', bike_serial_number, station_name, date
    FROM ($fact_maintenance_load)
), loaded(table_name, goes) AS (
    SELECT 'dim_users', false FROM users
    UNION ALL SELECT 'dim_bike_types', bike_type = 'Trail Hardtail' FROM bike_types
    UNION ALL SELECT 'dim_bikes', bike_type = 'Trail Hardtail' FROM bikes
    UNION ALL SELECT 'dim_stations', station_name = 'Velmorra Central Quay' FROM stations
    UNION ALL SELECT 'dim_time', date < '2024-04-01' FROM ($dim_time_load)
    UNION ALL
    SELECT table_name,
        (date < '2024-04-01' OR station_name = 'Velmorra Central Quay' OR bike_serial_number IN (FROM retired)) IS TRUE
    FROM facts
)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_removed,
    count(*) FILTER (NOT goes) AS rows_after
FROM ($warehouse_tables) LEFT JOIN (FROM loaded WHERE ($all_types_known)) USING (table_name)
GROUP BY 1
