-- Land-transport admissions per municipality, processing year and admission character, with deaths and shares.
WITH c AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, def_car_int AS carater_internacao,
         count(*) AS TOTAL_INTERNACOES, CAST(count(*) FILTER (WHERE def_morte = 'Sim') AS BIGINT) AS OBITOS
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%' AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL
  GROUP BY 1, 2, 3
),
t AS (SELECT *, sum(TOTAL_INTERNACOES) OVER (PARTITION BY cod_sih, ano) AS total FROM c)
SELECT cod_sih, ano, carater_internacao, TOTAL_INTERNACOES, OBITOS, (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (total) IS NULL THEN NULL WHEN (total) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (total) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS PARTICIPACAO
FROM t
