WITH RECURSIVE held AS (
    SELECT DISTINCT user_phone,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM (SELECT user_phone, email FROM users UNION ALL SELECT user_phone, email FROM user_changes)
), reach(user_phone, other) AS (
    SELECT DISTINCT user_phone, user_phone FROM held
    UNION
    SELECT reach.user_phone, b.user_phone
    FROM reach
    JOIN held a ON a.user_phone = reach.other
    JOIN held b ON b.email = a.email
)
SELECT user_phone, min(other) AS group_phone, count(*) AS group_size
FROM reach
GROUP BY 1
