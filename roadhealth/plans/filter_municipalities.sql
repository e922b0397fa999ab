-- Works rows whose code equals one of the listed municipality codes.
SELECT id_obra, codigo_ibge, ano_fim_obra FROM works_portfolio WHERE codigo_ibge IN (3304557, 5300108, 3550308)
