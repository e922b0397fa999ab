-- Vehicles per 100 inhabitants per municipality and year.
SELECT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao,
  (CASE WHEN (TOTAL_VEICULOS) IS NULL OR (Populacao) IS NULL THEN NULL WHEN (Populacao) <> 0 THEN CAST(TOTAL_VEICULOS AS DOUBLE) / (Populacao) WHEN (TOTAL_VEICULOS) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_VEICULOS) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_POPULACAO_VEICULOS
FROM (SELECT DISTINCT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao FROM vehicle_fleet
      WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL)
