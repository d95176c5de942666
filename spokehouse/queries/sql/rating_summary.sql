WITH kept AS (
    FROM feedbacks
    QUALIFY row_number() OVER (PARTITION BY rental_id, user_phone ORDER BY feedback_id DESC) = 1
)
SELECT bike_type, bike_model, count(*) AS feedbacks, count(*) FILTER (rate BETWEEN 1 AND 5) AS rated,
    avg(rate) FILTER (rate BETWEEN 1 AND 5) AS mean_rate, count(*) FILTER (rate IN (1, 2)) AS low_ratings,
    count(*) FILTER (comment_text <> '') AS with_comment,
    count(*) FILTER (f.user_phone <> r.user_phone) AS by_other_user
FROM kept f
JOIN rentals r USING (rental_id)
JOIN bikes USING (bike_serial_number)
GROUP BY 1, 2
