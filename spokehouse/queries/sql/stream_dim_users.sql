SELECT user_phone, user_name, email, registration_date, birth_date, change_id AS first_change_id
FROM (FROM users UNION ALL BY NAME FROM user_changes WHERE NOT is_deleted)
QUALIFY row_number() OVER (PARTITION BY user_phone ORDER BY change_id NULLS FIRST) = 1
