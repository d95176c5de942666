WITH months AS (
    SELECT last_day(make_date(2024, month::INT, 1)) AS month_end FROM range(1, 13) AS months(month)
), balances AS (
    SELECT month_end, date_diff('month', end_time::DATE, month_end)::INT AS age_months, user_phone,
        total_price - coalesce((
            SELECT sum(amount) FROM payments p WHERE p.rental_id = r.rental_id AND payment_time::DATE <= month_end
        ), 0) AS balance
    FROM rentals r JOIN months ON end_time::DATE <= month_end
)
SELECT month_end, age_months, count(*) FILTER (balance > 0) AS owing_rentals,
    sum(greatest(balance, 0))::DECIMAL(20, 2) AS owed, count(DISTINCT user_phone) FILTER (balance > 0) AS debtors,
    count(*) FILTER (balance < 0) AS credit_rentals, sum(greatest(-balance, 0))::DECIMAL(20, 2) AS credit
FROM balances
WHERE balance <> 0
GROUP BY 1, 2
