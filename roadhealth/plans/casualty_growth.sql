-- Casualties, deaths per 100 injured and casualty growth per municipality from the accident source.
WITH d AS (
  SELECT DISTINCT codigo_ibge, ano, municipio, total_mortes, total_feridos,
         total_mortes + total_feridos AS TOTAL_DE_ACIDENTES
  FROM traffic_accidents WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
),
w AS (SELECT *, last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur, last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT codigo_ibge, ano, municipio, total_mortes, total_feridos, TOTAL_DE_ACIDENTES,
  (CASE WHEN (total_mortes) IS NULL OR (total_feridos) IS NULL THEN NULL WHEN (total_feridos) <> 0 THEN CAST(total_mortes AS DOUBLE) / (total_feridos) WHEN (total_mortes) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total_mortes) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_FERIDOS_MORTES,
  (CASE WHEN (cur) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(cur AS DOUBLE) / (prev) WHEN (cur) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cur) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_ACIDENTES
FROM w
