SELECT * FROM payments
UNION ALL
SELECT v[1]::BIGINT, v[2]::BIGINT, v[3]::DECIMAL(10, 2), v[4]::TIMESTAMP, v[5]
FROM ($added_by_single_ingest) WHERE table_name = 'payments'
