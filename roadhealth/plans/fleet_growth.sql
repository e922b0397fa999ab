-- Year-on-year change of fleet and population per municipality over the last known values.
WITH d AS (
  SELECT DISTINCT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao FROM vehicle_fleet
  WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
),
w AS (SELECT *, last_value(TOTAL_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc, last_value(TOTAL_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vp, last_value(Populacao IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pc, last_value(Populacao IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pp FROM d)
SELECT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao,
  (CASE WHEN (vc) IS NULL OR (vp) IS NULL THEN NULL WHEN (vp) <> 0 THEN CAST(vc AS DOUBLE) / (vp) WHEN (vc) > 0 THEN CAST('inf' AS DOUBLE) WHEN (vc) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS vehicles_change,
  (CASE WHEN (pc) IS NULL OR (pp) IS NULL THEN NULL WHEN (pp) <> 0 THEN CAST(pc AS DOUBLE) / (pp) WHEN (pc) > 0 THEN CAST('inf' AS DOUBLE) WHEN (pc) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS population_change
FROM w
