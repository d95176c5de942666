SELECT count(*) = 0
FROM bikes
WHERE bike_type NOT IN (SELECT bike_type FROM bike_types)
