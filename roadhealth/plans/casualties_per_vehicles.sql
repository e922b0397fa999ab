-- Deaths and casualties per 10,000 vehicles per municipality and year, and the yearly change.
WITH a AS (
  SELECT DISTINCT ON (codigo_ibge, ano) codigo_ibge, ano, municipio, total_mortes, total_feridos
  FROM traffic_accidents WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
),
f AS (
  SELECT DISTINCT ON (codigo_ibge, ano) codigo_ibge, ano, TOTAL_VEICULOS
  FROM vehicle_fleet WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
),
r AS (
  SELECT a.codigo_ibge, a.ano, a.municipio, f.TOTAL_VEICULOS, a.total_mortes + a.total_feridos AS TOTAL_DE_ACIDENTES,
    (CASE WHEN (a.total_mortes) IS NULL OR (f.TOTAL_VEICULOS) IS NULL THEN NULL WHEN (f.TOTAL_VEICULOS) <> 0 THEN CAST(a.total_mortes AS DOUBLE) / (f.TOTAL_VEICULOS) WHEN (a.total_mortes) > 0 THEN CAST('inf' AS DOUBLE) WHEN (a.total_mortes) < 0 THEN CAST('-inf' AS DOUBLE) END) * 10000 AS TAXA_MORTES_10K_VEICULOS,
    (CASE WHEN (a.total_mortes + a.total_feridos) IS NULL OR (f.TOTAL_VEICULOS) IS NULL THEN NULL WHEN (f.TOTAL_VEICULOS) <> 0 THEN CAST(a.total_mortes + a.total_feridos AS DOUBLE) / (f.TOTAL_VEICULOS) WHEN (a.total_mortes + a.total_feridos) > 0 THEN CAST('inf' AS DOUBLE) WHEN (a.total_mortes + a.total_feridos) < 0 THEN CAST('-inf' AS DOUBLE) END) * 10000 AS TAXA_ACIDENTES_10K_VEICULOS
  FROM a JOIN f ON a.codigo_ibge = f.codigo_ibge AND a.ano = f.ano
),
w AS (SELECT *, last_value(TAXA_ACIDENTES_10K_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur, last_value(TAXA_ACIDENTES_10K_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT codigo_ibge, ano, municipio, TOTAL_VEICULOS, TOTAL_DE_ACIDENTES, TAXA_MORTES_10K_VEICULOS,
  TAXA_ACIDENTES_10K_VEICULOS, (CASE WHEN (cur) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(cur AS DOUBLE) / (prev) WHEN (cur) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cur) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS VARIACAO
FROM w
