SELECT * FROM rentals
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted), changed_at
FROM rental_changes ANTI JOIN rentals USING (rental_id) WHERE NOT is_deleted
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id) = 1
