-- Road casualties per 100 inhabitants over all years, ranked within each state.
WITH a AS (SELECT DISTINCT codigo_ibge, ano, UF, total_mortes + total_feridos AS casualties FROM traffic_accidents),
f AS (SELECT DISTINCT codigo_ibge, ano, Populacao FROM vehicle_fleet),
s AS (
  SELECT a.UF, codigo_ibge, count(*) AS n_anos, CAST(sum(casualties) AS BIGINT) AS TOTAL_DE_ACIDENTES, sum(Populacao) AS people
  FROM a JOIN f USING (codigo_ibge, ano) WHERE casualties IS NOT NULL AND Populacao IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(TOTAL_DE_ACIDENTES AS DOUBLE) / nullif(people, 0) * 100 AS rate FROM s)
SELECT UF, codigo_ibge, n_anos, TOTAL_DE_ACIDENTES, rate AS TAXA_ACIDENTES_POPULACAO,
  CASE WHEN rate IS NOT NULL THEN rank() OVER (PARTITION BY UF ORDER BY rate DESC NULLS LAST) END AS posicao
FROM r
