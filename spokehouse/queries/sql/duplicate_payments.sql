SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, rental_id, amount,
    ((epoch_us(payment_time) - epoch_us(lag(payment_time) OVER alike)) * 0.000001)::DECIMAL(26, 6) AS gap_seconds
FROM payments WHERE amount > 0
WINDOW alike AS (PARTITION BY rental_id, amount, payment_method ORDER BY payment_time, payment_id)
QUALIFY gap_seconds <= 600
