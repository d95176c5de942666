SELECT unnest(
    ['dim_users', 'dim_bike_types', 'dim_bikes', 'dim_stations', 'dim_time', 'fact_rentals', 'fact_maintenance']
) AS table_name
