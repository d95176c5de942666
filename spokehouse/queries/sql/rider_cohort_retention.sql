WITH cohorts AS (
    SELECT user_phone, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, start_time::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT user_phone) AS active_riders, count(*) AS rentals, active_riders / cohort_size AS retention
FROM cohorts
JOIN rentals USING (user_phone)
WHERE start_time >= cohort_month
GROUP BY 1, 2, 3
