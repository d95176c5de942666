SELECT * FROM bike_changes
QUALIFY row_number() OVER (PARTITION BY bike_serial_number ORDER BY changed_at DESC, change_id DESC) = 1
