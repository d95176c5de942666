WITH offers AS (
    SELECT *, DATE '2025-04-01' AS start_date FROM bikes
    UNION ALL BY NAME SELECT *, DATE '2025-04-15' AS start_date
    FROM ($latest_bike_changes)
)
SELECT bike_serial_number, bike_type, bike_model, bike_status, true AS is_current, start_date, NULL::DATE AS end_date
FROM offers
WHERE start_date NOT IN (SELECT start_date FROM offers ANTI JOIN bike_types USING (bike_type))
QUALIFY row_number() OVER (PARTITION BY bike_serial_number ORDER BY start_date) = 1
