SELECT user_phone, count(*) AS total_rentals_count, round(sum(micros) / 60000000)::BIGINT AS total_rentals_duration,
    sum(total_price)::DECIMAL(20, 2) AS total_rentals_price, max(start_time) AS last_start_time
FROM ($rides) GROUP BY 1
