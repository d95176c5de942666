WITH retired AS (
    SELECT bike_serial_number
    FROM bikes
    SEMI JOIN bike_types USING (bike_type)
    WHERE bike_type = 'Trail Hardtail'
), removed AS (
    SELECT rental_id FROM rentals SEMI JOIN retired USING (bike_serial_number)
), counts(table_name, rows_before, rows_removed) AS (
    SELECT 'bike_types', count(*), count(*) FILTER (bike_type = 'Trail Hardtail')
    FROM bike_types
    UNION ALL SELECT 'bikes', count(*), count(*) FILTER (bike_serial_number IN (FROM retired))
    FROM bikes
    UNION ALL SELECT 'rentals', count(*), count(*) FILTER (bike_serial_number IN (FROM retired))
    FROM rentals
    UNION ALL SELECT 'maintenance', count(*), count(*) FILTER (bike_serial_number IN (FROM retired))
    FROM maintenance
    UNION ALL SELECT 'payments', count(*), count(*) FILTER (rental_id IN (FROM removed))
    FROM payments
    UNION ALL SELECT 'feedbacks', count(*), count(*) FILTER (rental_id IN (FROM removed))
    FROM feedbacks
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
