SELECT file_name, line_no, v[1] AS user_phone, v[2] AS user_name, v[3] AS email,
    v[4]::DATE AS registration_date, v[5]::DATE AS birth_date
FROM ($sound_records) WHERE table_name = 'users'
