SELECT user_phone, count(*) FILTER (seen AND year(start_time) = 2024 AND bike_status = 'available') AS stale_facts,
    count(*) FILTER (seen) AS stored_count, count(*) AS current_count,
    (sum(total_price) FILTER (seen))::DECIMAL(20, 2) AS stored_price, sum(total_price)::DECIMAL(20, 2) AS current_price
FROM (SELECT *, recorded_at < '2024-07-01' AS seen FROM rentals)
LEFT JOIN bikes USING (bike_serial_number)
GROUP BY 1 HAVING stale_facts > 0 AND current_count > stored_count
