WITH running AS (
    SELECT *, sum(amount) OVER (PARTITION BY rental_id ORDER BY payment_time, payment_id) AS paid
    FROM payments
)
SELECT rental_id, start_time, end_time, recorded_at, min(payment_time) AS first_payment_at,
    min(payment_time) FILTER (paid >= total_price) AS paid_in_full_at,
    (SELECT count(*) FROM feedbacks f WHERE f.rental_id = r.rental_id) AS feedbacks
FROM rentals r LEFT JOIN running USING (rental_id) GROUP BY 1, 2, 3, 4
