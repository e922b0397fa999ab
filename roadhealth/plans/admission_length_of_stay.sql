-- Days in hospital of land-transport admissions per municipality and processing year.
WITH a AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, int_MUNNOME,
         datediff('day', CAST(try_strptime(DT_INTER, '%Y%m%d') AS DATE), CAST(try_strptime(DT_SAIDA, '%Y%m%d') AS DATE)) AS d
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
    AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL AND int_MUNNOME IS NOT NULL
),
s AS (
  SELECT cod_sih, ano, int_MUNNOME, count(*) AS TOTAL_INTERNACOES,
         count(CASE WHEN d >= 0 THEN d END) AS known, CAST(sum(CASE WHEN d >= 0 THEN d END) AS BIGINT) AS DIAS_TOTAL,
         CAST(count(*) FILTER (WHERE d >= 0 AND d > 7) AS BIGINT) AS LONGAS
  FROM a GROUP BY 1, 2, 3
)
SELECT cod_sih, ano, int_MUNNOME, TOTAL_INTERNACOES, DIAS_TOTAL,
  CASE WHEN (DIAS_TOTAL) IS NULL OR (known) IS NULL THEN NULL WHEN (known) <> 0 THEN CAST(DIAS_TOTAL AS DOUBLE) / (known) WHEN (DIAS_TOTAL) > 0 THEN CAST('inf' AS DOUBLE) WHEN (DIAS_TOTAL) < 0 THEN CAST('-inf' AS DOUBLE) END AS PERMANENCIA_MEDIA, LONGAS,
  (CASE WHEN (LONGAS) IS NULL OR (known) IS NULL THEN NULL WHEN (known) <> 0 THEN CAST(LONGAS AS DOUBLE) / (known) WHEN (LONGAS) > 0 THEN CAST('inf' AS DOUBLE) WHEN (LONGAS) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_LONGAS
FROM s
