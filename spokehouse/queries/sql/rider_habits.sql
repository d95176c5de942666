-- The features on which riders are segmented.
SELECT user_phone, avg((isodow(start_time) >= 6)::INT) AS weekend_share,
    avg((hour(start_time) NOT BETWEEN 5 AND 19)::INT) AS night_share, avg(ln(1 + micros / 60000000)) AS mean_log_minutes
FROM ($rides) SEMI JOIN users USING (user_phone) WHERE micros > 0 GROUP BY 1
