WITH riders AS (
    SELECT station_name, quarter, user_phone, count(*) AS rentals, coalesce(sum(minutes), 0)::BIGINT AS minutes
    FROM ($reported_rides)
    WHERE known_phone IS NOT NULL AND known_station IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT station_name, quarter,
    (row_number() OVER (PARTITION BY station_name, quarter ORDER BY rentals DESC, minutes DESC, user_phone))::INT
        AS rank_no,
    user_phone, rentals, minutes
FROM riders QUALIFY rank_no <= 10
