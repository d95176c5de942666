WITH closed AS (
    SELECT user_phone FROM ($latest_user_changes) WHERE is_deleted
), phones AS (
    (SELECT user_phone FROM users UNION SELECT user_phone FROM user_changes) EXCEPT FROM closed
), fleet AS (
    FROM bikes ANTI JOIN bike_changes USING (bike_serial_number)
    UNION ALL SELECT * EXCLUDE (change_id, changed_at) FROM ($latest_bike_changes)
), states AS (
    SELECT false AS is_after, user_phone, station_name, start_time, end_time, bike_status
    FROM rentals JOIN bikes USING (bike_serial_number)
    UNION ALL SELECT true, user_phone, station_name, start_time, end_time, bike_status
    FROM ($rentals_merge_changes) JOIN fleet USING (bike_serial_number) ANTI JOIN closed USING (user_phone)
)
SELECT quarter(start_time)::INT AS quarter, s.station_name, count(*) FILTER (NOT is_after) AS rentals_before,
    count(*) FILTER (is_after) AS rentals_after, count(DISTINCT p.user_phone) FILTER (is_after) AS riders,
    (sum(round((epoch_us(end_time) - epoch_us(start_time)) / 60000000)) FILTER (is_after))::BIGINT AS minutes
FROM states r
LEFT JOIN phones p ON p.user_phone = r.user_phone
LEFT JOIN stations s ON s.station_name = r.station_name
WHERE year(start_time) = 2024 AND bike_status = 'available' AND ($all_types_known)
    AND NOT EXISTS (FROM fleet ANTI JOIN bike_types USING (bike_type))
GROUP BY 1, 2
