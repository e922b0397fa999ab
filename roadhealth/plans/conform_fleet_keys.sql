-- Fleet rows of the default municipalities with the 6-digit key.
SELECT *, substr(CAST(codigo_ibge AS VARCHAR), 1, length(CAST(codigo_ibge AS VARCHAR)) - 1) AS cod_sih FROM vehicle_fleet WHERE codigo_ibge IN (3304557, 5300108, 3550308)
