-- Land-transport admissions per municipality and year beside the number of works finished that year,
-- with admission growth over the years that have finished works.
WITH adm AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, CAST(ANO_CMPT AS VARCHAR) AS ano, int_MUNNOME, count(*) AS TOTAL_INTERNACOES
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
    AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL AND int_MUNNOME IS NOT NULL
  GROUP BY 1, 2, 3
),
wk AS (
  SELECT substr(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR), 1, length(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR)) - 1) AS cod_sih, CAST(CAST(trunc(ano_fim_obra) AS BIGINT) AS VARCHAR) AS ano,
         count(*) AS TOTAL_OBRAS
  FROM works_portfolio WHERE codigo_ibge IS NOT NULL AND ano_fim_obra IS NOT NULL
  GROUP BY 1, 2
),
j AS (
  SELECT a.cod_sih, a.ano, a.int_MUNNOME, a.TOTAL_INTERNACOES, w.TOTAL_OBRAS
  FROM adm a JOIN wk w ON a.cod_sih = w.cod_sih AND a.ano = w.ano
),
l AS (
  SELECT *, lag(TOTAL_INTERNACOES) OVER (PARTITION BY cod_sih, int_MUNNOME ORDER BY CAST(ano AS BIGINT)) AS prev FROM j
)
SELECT cod_sih, ano, int_MUNNOME, TOTAL_INTERNACOES, TOTAL_OBRAS,
  (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (prev) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_INTERNACOES
FROM l
