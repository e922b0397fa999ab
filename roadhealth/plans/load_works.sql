-- Works rows of the default municipalities.
SELECT * FROM works_portfolio WHERE codigo_ibge IN (3304557, 5300108, 3550308)
