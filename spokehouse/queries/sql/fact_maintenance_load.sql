SELECT * EXCLUDE (load_run) FROM ($maintenance_offers) WHERE load_run = 2
