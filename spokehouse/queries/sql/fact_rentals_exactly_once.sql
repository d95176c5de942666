SELECT * EXCLUDE (micros) FROM ($rental_offers)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY load_run) = 1
