-- Fleet rows of the default municipalities.
SELECT * FROM vehicle_fleet WHERE codigo_ibge IN (3304557, 5300108, 3550308)
