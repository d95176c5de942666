SELECT * FROM user_changes
QUALIFY row_number() OVER (PARTITION BY user_phone ORDER BY changed_at DESC, change_id DESC) = 1
