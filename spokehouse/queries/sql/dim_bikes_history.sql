WITH states AS (
    FROM bikes
    UNION ALL BY NAME
    (FROM bike_changes
        QUALIFY row_number() OVER (PARTITION BY bike_serial_number, changed_at ORDER BY change_id DESC) = 1)
), openings AS (
    FROM states
    QUALIFY [bike_type, bike_model, bike_status] IS DISTINCT FROM
        lag([bike_type, bike_model, bike_status]) OVER (PARTITION BY bike_serial_number ORDER BY changed_at NULLS FIRST)
)
SELECT bike_serial_number, (row_number() OVER bike)::INT AS version_no, bike_type, bike_model, bike_status,
    changed_at AS valid_from, lead(changed_at) OVER bike AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW bike AS (PARTITION BY bike_serial_number ORDER BY changed_at NULLS FIRST)
