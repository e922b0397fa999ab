-- Land-transport admissions per 100,000 inhabitants per state and year (state and population from the fleet table).
WITH places AS (
  SELECT substr(CAST(codigo_ibge AS VARCHAR), 1, length(CAST(codigo_ibge AS VARCHAR)) - 1) AS cod_sih, ano, UF AS uf, Populacao
  FROM (SELECT DISTINCT ON (codigo_ibge, ano) * FROM vehicle_fleet WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL)
  WHERE UF IS NOT NULL AND Populacao IS NOT NULL
),
population AS (SELECT uf, ano, sum(Populacao) AS POPULACAO FROM places GROUP BY 1, 2),
counted AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, count(*) AS n FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%' AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL
  GROUP BY 1, 2
),
per_state AS (
  SELECT p.uf, c.ano, sum(c.n) AS n FROM counted c JOIN places p ON p.cod_sih = c.cod_sih AND p.ano = c.ano GROUP BY 1, 2
)
SELECT p.uf, p.ano, CAST(coalesce(s.n, 0) AS BIGINT) AS TOTAL_INTERNACOES, CAST(p.POPULACAO AS BIGINT) AS POPULACAO,
  (CASE WHEN (coalesce(s.n, 0)) IS NULL OR (p.POPULACAO) IS NULL THEN NULL WHEN (p.POPULACAO) <> 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / (p.POPULACAO) WHEN (coalesce(s.n, 0)) > 0 THEN CAST('inf' AS DOUBLE) WHEN (coalesce(s.n, 0)) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100000 AS TAXA_100K
FROM population p LEFT JOIN per_state s ON s.uf = p.uf AND s.ano = p.ano
