-- Motorcyclists' share (V20-V29) of land-transport admissions beside motorcycles' share of the fleet.
WITH counted AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, count(*) AS TOTAL_INTERNACOES,
         CAST(count(*) FILTER (WHERE DIAGSEC1 LIKE 'V2%') AS BIGINT) AS INTERNACOES_MOTOCICLISTAS
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%' AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL
  GROUP BY 1, 2
),
vehicles AS (
  SELECT substr(CAST(codigo_ibge AS VARCHAR), 1, length(CAST(codigo_ibge AS VARCHAR)) - 1) AS cod_sih, ano, sum(MOTOCICLETA) AS motos, sum(TOTAL_VEICULOS) AS vehicles
  FROM (SELECT DISTINCT ON (codigo_ibge, ano) * FROM vehicle_fleet WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL)
  WHERE MOTOCICLETA IS NOT NULL AND TOTAL_VEICULOS IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.cod_sih, c.ano, c.TOTAL_INTERNACOES, c.INTERNACOES_MOTOCICLISTAS,
  (CASE WHEN (c.INTERNACOES_MOTOCICLISTAS) IS NULL OR (c.TOTAL_INTERNACOES) IS NULL THEN NULL WHEN (c.TOTAL_INTERNACOES) <> 0 THEN CAST(c.INTERNACOES_MOTOCICLISTAS AS DOUBLE) / (c.TOTAL_INTERNACOES) WHEN (c.INTERNACOES_MOTOCICLISTAS) > 0 THEN CAST('inf' AS DOUBLE) WHEN (c.INTERNACOES_MOTOCICLISTAS) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_MOTOCICLISTAS,
  (CASE WHEN (v.motos) IS NULL OR (v.vehicles) IS NULL THEN NULL WHEN (v.vehicles) <> 0 THEN CAST(v.motos AS DOUBLE) / (v.vehicles) WHEN (v.motos) > 0 THEN CAST('inf' AS DOUBLE) WHEN (v.motos) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_MOTOCICLETAS_FROTA
FROM counted c LEFT JOIN vehicles v ON v.cod_sih = c.cod_sih AND v.ano = c.ano
