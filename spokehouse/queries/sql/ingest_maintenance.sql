SELECT * EXCLUDE (recorded_at) FROM maintenance
UNION ALL
SELECT v[1]::BIGINT, v[2]::BIGINT, v[3], v[4], v[5]::DATE, v[6]::DATE, v[7]::DECIMAL(10, 2)
FROM ($added_by_single_ingest) WHERE table_name = 'maintenance'
