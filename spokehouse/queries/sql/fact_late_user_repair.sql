WITH arrivals AS (
    FROM user_changes WHERE NOT is_deleted
    QUALIFY row_number() OVER (PARTITION BY user_phone ORDER BY changed_at, change_id) = 1
)
SELECT rental_id, user_phone, user_name IS NOT NULL AS repaired, user_name
FROM ($reported_rides)
LEFT JOIN arrivals USING (user_phone)
WHERE known_phone IS NULL
