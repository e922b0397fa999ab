-- Casualties, deaths per 100 injured, vehicles and casualties per 100 inhabitants and casualty growth
-- for accident rows that have a base death-series row, paired with fleet rows of equal code, year and name.
WITH mi AS (
  SELECT b.cod, b.nome, b.periodo, b.valor, s1.valor AS total_mulheres, s2.valor AS total_homens, s3.valor AS total_jovens, s4.valor AS total_jovens_homens, s5.valor AS total_jovens_mulheres, s6.valor AS taxa_transporte, s7.valor AS taxa_mulheres, s8.valor AS taxa_homens, s9.valor AS taxa_jovens, s10.valor AS taxa_jovens_homens, s11.valor AS taxa_jovens_mulheres
  FROM (SELECT cod, nome, periodo, valor FROM death_counts WHERE serie = 'total' AND periodo BETWEEN 2010 AND 2020) b
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'mulheres') s1
    ON s1.cod = b.cod AND s1.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'homens') s2
    ON s2.cod = b.cod AND s2.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens') s3
    ON s3.cod = b.cod AND s3.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens_homens') s4
    ON s4.cod = b.cod AND s4.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens_mulheres') s5
    ON s5.cod = b.cod AND s5.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'total') s6
    ON s6.cod = b.cod AND s6.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'mulheres') s7
    ON s7.cod = b.cod AND s7.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'homens') s8
    ON s8.cod = b.cod AND s8.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens') s9
    ON s9.cod = b.cod AND s9.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens_homens') s10
    ON s10.cod = b.cod AND s10.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens_mulheres') s11
    ON s11.cod = b.cod AND s11.periodo = b.periodo
),
la AS (
  SELECT a.codigo_ibge AS cod, a.municipio, a.UF, a.ano, a.Populacao, a.total_mortes, a.total_feridos,
         mi.nome, mi.valor, mi.total_mulheres, mi.total_homens, mi.total_jovens, mi.total_jovens_homens,
         mi.total_jovens_mulheres, mi.taxa_transporte, mi.taxa_mulheres, mi.taxa_homens, mi.taxa_jovens,
         mi.taxa_jovens_homens, mi.taxa_jovens_mulheres
  FROM traffic_accidents a JOIN mi ON a.codigo_ibge = mi.cod AND a.ano = mi.periodo
),
fl AS (SELECT * FROM vehicle_fleet),
pairs AS (
  SELECT substr(CAST(la.cod AS VARCHAR), 1, length(CAST(la.cod AS VARCHAR)) - 1) AS cod_sih, la.municipio, la.ano, f.TOTAL_VEICULOS, f.Populacao AS Populacao_y,
         la.total_mortes, la.total_feridos
  FROM la JOIN fl f ON la.cod = f.codigo_ibge AND la.ano = f.ano AND la.municipio IS NOT DISTINCT FROM f.municipio
),
c AS (SELECT *, total_mortes + total_feridos AS TOTAL_DE_ACIDENTES FROM pairs),
w AS (
  SELECT *,
    last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY cod_sih, municipio ORDER BY ano
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur,
    last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY cod_sih, municipio ORDER BY ano
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM c
)
SELECT cod_sih, municipio, ano, TOTAL_VEICULOS, Populacao_y, total_mortes, total_feridos, TOTAL_DE_ACIDENTES,
  (CASE WHEN (total_mortes) IS NULL OR (total_feridos) IS NULL THEN NULL WHEN (total_feridos) <> 0 THEN CAST(total_mortes AS DOUBLE) / (total_feridos) WHEN (total_mortes) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total_mortes) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_FERIDOS_MORTES,
  (CASE WHEN (TOTAL_VEICULOS) IS NULL OR (Populacao_y) IS NULL THEN NULL WHEN (Populacao_y) <> 0 THEN CAST(TOTAL_VEICULOS AS DOUBLE) / (Populacao_y) WHEN (TOTAL_VEICULOS) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_VEICULOS) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_POPULACAO_VEICULOS,
  (CASE WHEN (TOTAL_DE_ACIDENTES) IS NULL OR (Populacao_y) IS NULL THEN NULL WHEN (Populacao_y) <> 0 THEN CAST(TOTAL_DE_ACIDENTES AS DOUBLE) / (Populacao_y) WHEN (TOTAL_DE_ACIDENTES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_DE_ACIDENTES) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_ACIDENTES_POPULACAO,
  (CASE WHEN (cur) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(cur AS DOUBLE) / (prev) WHEN (cur) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cur) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_ACIDENTES
FROM w
