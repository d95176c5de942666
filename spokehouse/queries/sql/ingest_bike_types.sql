SELECT * FROM bike_types
UNION ALL SELECT v[1], v[2]::DECIMAL(10, 2)
FROM ($added_by_single_ingest)
WHERE table_name = 'bike_types'
