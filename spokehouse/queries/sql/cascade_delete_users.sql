WITH closed AS (
    SELECT user_phone
    FROM ($latest_user_changes)
    SEMI JOIN users USING (user_phone)
    WHERE is_deleted
), removed AS (
    SELECT rental_id FROM rentals SEMI JOIN closed USING (user_phone)
)
SELECT 'users' AS table_name, user_phone AS row_key FROM closed
UNION ALL SELECT 'rentals', rental_id::VARCHAR FROM removed
UNION ALL SELECT 'payments', payment_id::VARCHAR
FROM payments
SEMI JOIN removed USING (rental_id)
UNION ALL SELECT 'feedbacks', feedback_id::VARCHAR
FROM feedbacks
WHERE rental_id IN (FROM removed) OR user_phone IN (FROM closed)
