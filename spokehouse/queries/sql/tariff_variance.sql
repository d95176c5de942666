WITH priced AS (
    SELECT bike_type, date, total_price, (hourly_rate * 100)::HUGEINT * micros AS cent_micros,
        (sign(cent_micros) * ((abs(cent_micros) + 1800000000) // 3600000000))::BIGINT * 0.01 AS list_price
    FROM ($rides)
    JOIN bikes USING (bike_serial_number)
    JOIN bike_types USING (bike_type)
    WHERE micros > 0 AND total_price IS NOT NULL
)
SELECT bike_type, date_trunc('month', date)::DATE AS month_start, count(*) AS rentals,
    sum(total_price)::DECIMAL(20, 2) AS charged, sum(list_price)::DECIMAL(20, 2) AS list_amount,
    (charged - list_amount)::DECIMAL(20, 2) AS difference, count(*) FILTER (total_price < list_price) AS below_list
FROM priced GROUP BY 1, 2
