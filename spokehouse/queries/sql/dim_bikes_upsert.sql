SELECT bike_serial_number, coalesce(c.bike_type, b.bike_type) AS bike_type,
    coalesce(c.bike_model, b.bike_model) AS bike_model, coalesce(c.bike_status, b.bike_status) AS bike_status,
    CASE WHEN b.bike_type IS NULL THEN 'inserted'
        WHEN c.bike_type <> b.bike_type OR c.bike_model <> b.bike_model OR c.bike_status <> b.bike_status THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM bikes b FULL JOIN ($latest_bike_changes) c USING (bike_serial_number)
