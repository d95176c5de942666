SELECT r.rental_id, user_phone, total_price, count(payment_id) AS payments_in_time,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid_in_time
FROM rentals r
LEFT JOIN payments p ON p.rental_id = r.rental_id AND payment_time BETWEEN start_time AND end_time + INTERVAL 24 HOUR
WHERE end_time IS NOT NULL AND total_price > 0
GROUP BY 1, 2, 3 HAVING paid_in_time < total_price
