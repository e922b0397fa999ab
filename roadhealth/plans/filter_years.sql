-- Base death-series rows of 2010 to 2020.
SELECT cod, nome, periodo, valor, serie FROM death_counts WHERE serie = 'total' AND periodo BETWEEN 2010 AND 2020
