WITH riders AS (
    SELECT user_phone, max(start_time)::DATE AS last_ride, count(*) AS rentals,
        coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS spend
    FROM rentals SEMI JOIN users USING (user_phone) GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_ride) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM riders
