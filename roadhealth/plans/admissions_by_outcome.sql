-- Land-transport admissions per municipality, processing year and discharge reason, with mean stay and shares.
WITH a AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, def_cobranca AS desfecho,
         datediff('day', CAST(try_strptime(DT_INTER, '%Y%m%d') AS DATE), CAST(try_strptime(DT_SAIDA, '%Y%m%d') AS DATE)) AS d
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%' AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL
),
c AS (
  SELECT cod_sih, ano, desfecho, count(*) AS TOTAL_INTERNACOES,
         sum(CASE WHEN d >= 0 THEN d END) AS days, count(CASE WHEN d >= 0 THEN d END) AS known
  FROM a GROUP BY 1, 2, 3
),
t AS (SELECT *, sum(TOTAL_INTERNACOES) OVER (PARTITION BY cod_sih, ano) AS total FROM c)
SELECT cod_sih, ano, desfecho, TOTAL_INTERNACOES, CASE WHEN (days) IS NULL OR (known) IS NULL THEN NULL WHEN (known) <> 0 THEN CAST(days AS DOUBLE) / (known) WHEN (days) > 0 THEN CAST('inf' AS DOUBLE) WHEN (days) < 0 THEN CAST('-inf' AS DOUBLE) END AS PERMANENCIA_MEDIA,
  (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (total) IS NULL THEN NULL WHEN (total) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (total) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS PARTICIPACAO
FROM t
