WITH latest AS (
    FROM rental_changes
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (recorded_at), NULL::BIGINT AS last_change_id
FROM rentals
ANTI JOIN latest USING (rental_id)
UNION ALL SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id
FROM latest
WHERE NOT is_deleted
