-- Land-transport admissions per state of the file, processing year and weekday of admission, with shares.
WITH c AS (
  SELECT regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_', 1) AS uf, ANO_CMPT AS ano,
         dia_semana_internacao AS dia_semana, count(*) AS TOTAL_INTERNACOES
  FROM admissions WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%' AND ANO_CMPT IS NOT NULL
  GROUP BY 1, 2, 3
),
t AS (SELECT *, sum(TOTAL_INTERNACOES) OVER (PARTITION BY uf, ano) AS total FROM c)
SELECT uf, ano, dia_semana, TOTAL_INTERNACOES, (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (total) IS NULL THEN NULL WHEN (total) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (total) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS PARTICIPACAO FROM t
