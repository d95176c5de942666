WITH states AS (
    FROM (FROM bikes UNION ALL BY NAME FROM bike_changes)
    QUALIFY row_number() OVER (PARTITION BY bike_serial_number ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT bike_type, bike_status, count(*) AS bikes, max(changed_at) AS last_changed_at
FROM states
GROUP BY 1, 2
