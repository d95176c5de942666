SELECT * FROM bikes
UNION ALL SELECT v[1]::BIGINT, v[2], v[3], v[4]
FROM ($added_by_single_ingest)
WHERE table_name = 'bikes'
