SELECT * FROM stations
