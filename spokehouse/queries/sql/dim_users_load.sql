SELECT user_phone, user_name, email, registration_date, birth_date,
    true AS is_current, registration_date AS start_date, NULL::DATE AS end_date
FROM (
    FROM users
    UNION ALL BY NAME FROM ($latest_user_changes)
    ANTI JOIN users USING (user_phone)
    WHERE NOT is_deleted
)
