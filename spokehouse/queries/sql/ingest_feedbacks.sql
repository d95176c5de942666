SELECT * FROM feedbacks
UNION ALL
SELECT v[1]::BIGINT, v[2]::BIGINT, v[3], v[4]::INT, v[5]
FROM ($added_by_single_ingest) WHERE table_name = 'feedbacks'
