-- Land-transport admissions per municipality and year beside the fleet row(s) of that municipality
-- and year: admissions per 100 inhabitants and population growth.
WITH adm AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, int_MUNNOME, ANO_CMPT FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
),
fl AS (SELECT substr(CAST(codigo_ibge AS VARCHAR), 1, length(CAST(codigo_ibge AS VARCHAR)) - 1) AS cod_sih, ano, TOTAL_VEICULOS, Populacao FROM vehicle_fleet),
pairs AS (
  SELECT a.cod_sih, a.int_MUNNOME, f.ano, f.TOTAL_VEICULOS, f.Populacao
  FROM adm a JOIN fl f ON a.cod_sih = f.cod_sih AND a.ANO_CMPT = f.ano
),
g AS (
  SELECT cod_sih, int_MUNNOME, ano, TOTAL_VEICULOS, Populacao, count(*) AS TOTAL_INTERNACOES FROM pairs
  WHERE int_MUNNOME IS NOT NULL AND ano IS NOT NULL AND TOTAL_VEICULOS IS NOT NULL AND Populacao IS NOT NULL
  GROUP BY cod_sih, int_MUNNOME, ano, TOTAL_VEICULOS, Populacao
),
w AS (
  SELECT *, lag(Populacao) OVER (PARTITION BY cod_sih, int_MUNNOME ORDER BY ano, TOTAL_VEICULOS, Populacao) AS p FROM g
)
SELECT cod_sih, int_MUNNOME, ano, TOTAL_VEICULOS, Populacao, TOTAL_INTERNACOES,
  (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (Populacao) IS NULL THEN NULL WHEN (Populacao) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (Populacao) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_INTERNACOES_POPULACAO,
  (CASE WHEN (Populacao) IS NULL OR (p) IS NULL THEN NULL WHEN (p) <> 0 THEN CAST(Populacao AS DOUBLE) / (p) WHEN (Populacao) > 0 THEN CAST('inf' AS DOUBLE) WHEN (Populacao) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_POPULACAO
FROM w
