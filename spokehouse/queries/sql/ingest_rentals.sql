SELECT * EXCLUDE (recorded_at) FROM rentals
UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM ($stream_upload_ingest)
