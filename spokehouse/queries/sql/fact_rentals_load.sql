SELECT * EXCLUDE (rental_id, load_run, micros)
FROM ($rental_offers)
WHERE load_run = 2
