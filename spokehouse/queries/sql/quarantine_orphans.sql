-- In step 1 the given users and bikes can be parents, and in step 2 the late ones as well.
WITH steps AS (SELECT unnest([1, 2]) AS step), phones AS (
    SELECT step, user_phone FROM users, steps
    UNION SELECT 2, user_phone FROM ($latest_user_changes) WHERE NOT is_deleted
), serials AS (
    FROM (
        SELECT step, bike_serial_number, bike_type FROM bikes, steps
        UNION ALL SELECT 2, bike_serial_number, bike_type
        FROM ($latest_bike_changes) ANTI JOIN bikes USING (bike_serial_number)
    ) SEMI JOIN bike_types USING (bike_type)
), rides AS (
    SELECT step, rental_id
    FROM rentals JOIN phones USING (user_phone) JOIN serials USING (step, bike_serial_number)
    SEMI JOIN stations USING (station_name)
), stored(step, table_name, row_key) AS (
    SELECT step, 'bikes', bike_serial_number FROM serials
    UNION ALL SELECT step, 'rentals', rental_id FROM rides
    UNION ALL SELECT step, 'maintenance', maintenance_id
    FROM maintenance JOIN serials USING (bike_serial_number) SEMI JOIN stations USING (station_name)
    UNION ALL SELECT step, 'payments', payment_id FROM payments JOIN rides USING (rental_id)
    UNION ALL SELECT step, 'feedbacks', feedback_id
    FROM feedbacks JOIN rides USING (rental_id) JOIN phones USING (step, user_phone)
), given(table_name, row_key, has_parents) AS (
    SELECT 'bikes', bike_serial_number, bike_type IN (SELECT bike_type FROM bike_types) FROM bikes
    UNION ALL SELECT 'rentals', rental_id, user_phone IN (SELECT user_phone FROM users)
        AND bike_serial_number IN (SELECT bike_serial_number FROM bikes)
        AND station_name IN (SELECT station_name FROM stations)
    FROM rentals
    UNION ALL SELECT 'maintenance', maintenance_id, bike_serial_number IN (SELECT bike_serial_number FROM bikes)
        AND station_name IN (SELECT station_name FROM stations)
    FROM maintenance
    UNION ALL SELECT 'payments', payment_id, rental_id IN (SELECT rental_id FROM rentals) FROM payments
    UNION ALL SELECT 'feedbacks', feedback_id, rental_id IN (SELECT rental_id FROM rentals)
        AND user_phone IN (SELECT user_phone FROM users)
    FROM feedbacks
)
SELECT table_name, row_key, if(has_parents, 'held_parent', 'missing_parent') AS reason, count(step) = 1 AS released
FROM given LEFT JOIN stored USING (table_name, row_key)
GROUP BY 1, 2, 3
HAVING count(step) < 2
