SELECT * FROM bike_types
