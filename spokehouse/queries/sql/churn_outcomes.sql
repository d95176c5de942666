-- The exact columns beside the churn prediction.
SELECT user_phone, count(*) FILTER (start_time::DATE - DATE '2024-10-01' BETWEEN -90 AND -1) AS recent_rentals,
    NOT bool_or(start_time::DATE - DATE '2024-10-01' BETWEEN 0 AND 89) AS churned
FROM rentals
SEMI JOIN users USING (user_phone)
GROUP BY 1
HAVING recent_rentals > 0
