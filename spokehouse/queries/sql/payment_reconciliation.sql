SELECT rental_id, total_price, count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid,
    (total_price - paid)::DECIMAL(20, 2) AS balance,
    CASE WHEN start_time IS NULL THEN 'no_rental'
        WHEN total_price IS NULL THEN 'unpriced'
        WHEN balance = 0 THEN 'settled'
        WHEN count(payment_id) = 0 AND balance > 0 THEN 'unpaid'
        WHEN balance > 0 THEN 'underpaid'
        ELSE 'overpaid' END AS settlement
FROM rentals
FULL JOIN payments USING (rental_id)
GROUP BY rental_id, total_price, start_time
