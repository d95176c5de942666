SELECT * FROM users
UNION ALL SELECT v[1], v[2], v[3], v[5]::DATE, v[4]::DATE
FROM ($added_by_single_ingest)
WHERE table_name = 'users'
