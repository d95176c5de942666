SELECT * EXCLUDE (end_time, total_price)
FROM ($rentals_merge_changes)
WHERE end_time IS NULL
