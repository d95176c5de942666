WITH events AS (
    SELECT *, false AS is_deleted
    FROM users
    UNION ALL BY NAME SELECT DISTINCT *
    FROM user_changes
), states AS (
    SELECT *, CASE WHEN is_deleted THEN []
        ELSE [user_name, email, birth_date::VARCHAR, registration_date::VARCHAR] END AS state
    FROM events
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_phone ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT user_phone, (count(*) FILTER (NOT is_deleted) OVER account)::INT AS version_no,
    user_name, email, birth_date, registration_date, coalesce(changed_at::DATE, registration_date) AS start_date,
    (lead(changed_at) OVER account)::DATE AS end_date, end_date IS NULL AS is_current
FROM turns
WINDOW account AS (PARTITION BY user_phone ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT is_deleted
