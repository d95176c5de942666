SELECT quarter(date)::INT AS quarter, station_name, count(*) AS payments, count(DISTINCT user_phone) AS payers,
    sum(amount)::DECIMAL(20, 2) AS takings
FROM ($fact_payments_load) WHERE year(date) = 2024 GROUP BY 1, 2
