WITH months AS (
    SELECT date_trunc('month', payment_time)::DATE AS month_start,
        translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS payment_method,
        count(*) AS payments, sum(greatest(amount, 0))::DECIMAL(20, 2) AS received,
        sum(greatest(-amount, 0))::DECIMAL(20, 2) AS refunded
    FROM payments GROUP BY 1, 2
)
SELECT *, received::DOUBLE / nullif(sum(received) OVER (PARTITION BY month_start), 0)::DOUBLE AS received_share,
    (sum(received - refunded) OVER (PARTITION BY payment_method ORDER BY month_start))::DECIMAL(20, 2) AS net_to_date
FROM months
