-- Keys of the twelve death series that the wide join would null out, multiply or drop (2010-2020).
WITH k AS (
  SELECT 'death_counts' AS source_table, serie, cod, periodo FROM death_counts
  WHERE serie IN ('total', 'mulheres', 'homens', 'jovens', 'jovens_homens', 'jovens_mulheres')
  UNION ALL
  SELECT 'death_rates', serie, cod, periodo FROM death_rates
  WHERE serie IN ('total', 'mulheres', 'homens', 'jovens', 'jovens_homens', 'jovens_mulheres')
),
n AS (
  SELECT source_table, serie, cod, periodo, count(*) AS n_rows FROM k
  WHERE periodo BETWEEN 2010 AND 2020 GROUP BY ALL
),
base AS (SELECT cod, periodo FROM n WHERE source_table = 'death_counts' AND serie = 'total'),
sides(source_table, serie) AS (VALUES ('death_counts', 'mulheres'), ('death_counts', 'homens'), ('death_counts', 'jovens'), ('death_counts', 'jovens_homens'), ('death_counts', 'jovens_mulheres'), ('death_rates', 'total'), ('death_rates', 'mulheres'), ('death_rates', 'homens'), ('death_rates', 'jovens'), ('death_rates', 'jovens_homens'), ('death_rates', 'jovens_mulheres'))
SELECT s.source_table, s.serie, b.cod, b.periodo, 'missing' AS problem, CAST(0 AS BIGINT) AS n_rows
FROM base b CROSS JOIN sides s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.source_table = s.source_table AND n.serie = s.serie AND n.cod = b.cod AND n.periodo = b.periodo)
UNION ALL
SELECT source_table, serie, cod, periodo, 'orphan', n_rows FROM n
WHERE NOT (source_table = 'death_counts' AND serie = 'total')
  AND NOT EXISTS (SELECT 1 FROM base b WHERE b.cod = n.cod AND b.periodo = n.periodo)
UNION ALL
SELECT source_table, serie, cod, periodo, 'repeated', n_rows FROM n WHERE n_rows > 1
