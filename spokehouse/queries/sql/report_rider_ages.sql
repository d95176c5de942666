WITH facts AS (
    SELECT user_phone, count(*) AS n FROM ($reported_rides) GROUP BY 1
), lifetimes AS (
    SELECT user_phone, count(*) AS all_rides, sum(total_price) AS spend
    FROM rentals
    GROUP BY 1
)
SELECT CASE WHEN year(birth_date) <= 2024 THEN ((2024 - year(birth_date)) // 10 * 10)::INT END AS age_decade,
    count(*) AS riders, sum(n)::BIGINT AS rentals, sum(all_rides)::BIGINT AS lifetime_rentals,
    sum(spend)::DECIMAL(20, 2) AS lifetime_spend
FROM facts
JOIN lifetimes USING (user_phone)
JOIN users USING (user_phone)
GROUP BY 1
