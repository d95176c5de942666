SELECT * FROM stations
UNION ALL SELECT v[1], v[2], v[3]::INT
FROM ($added_by_single_ingest)
WHERE table_name = 'stations'
