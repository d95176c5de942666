WITH hours AS (
    SELECT station_name, isodow(start_time)::INT AS iso_weekday, hour(start_time)::INT AS hour,
        count(*) AS rentals, count(DISTINCT start_time::DATE) AS active_dates
    FROM rentals SEMI JOIN stations USING (station_name) GROUP BY 1, 2, 3
)
SELECT *, rentals / sum(rentals) OVER (PARTITION BY station_name) AS station_share,
    row_number() OVER (PARTITION BY station_name ORDER BY rentals DESC, iso_weekday, hour) = 1 AS is_peak
FROM hours
