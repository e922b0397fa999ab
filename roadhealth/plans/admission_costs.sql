-- Cost and in-hospital deaths of land-transport admissions per municipality and processing year.
WITH a AS (
  SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, int_MUNNOME,
         CAST(val_tot AS DECIMAL(20, 2)) AS val_tot, CAST(val_uti AS DECIMAL(20, 2)) AS val_uti,
         def_morte = 'Sim' AS died
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
    AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL AND int_MUNNOME IS NOT NULL
),
s AS (
  SELECT cod_sih, ano, int_MUNNOME, count(*) AS TOTAL_INTERNACOES, CAST(sum(val_tot) AS DOUBLE) AS total,
         count(val_tot) AS with_cost, CAST(sum(val_uti) AS DOUBLE) AS icu,
         count(*) FILTER (WHERE died) AS OBITOS
  FROM a GROUP BY 1, 2, 3
)
SELECT cod_sih, ano, int_MUNNOME, TOTAL_INTERNACOES, total AS CUSTO_TOTAL,
  CASE WHEN (total) IS NULL OR (with_cost) IS NULL THEN NULL WHEN (with_cost) <> 0 THEN CAST(total AS DOUBLE) / (with_cost) WHEN (total) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total) < 0 THEN CAST('-inf' AS DOUBLE) END AS CUSTO_MEDIO, icu AS CUSTO_UTI, CAST(OBITOS AS BIGINT) AS OBITOS,
  (CASE WHEN (OBITOS) IS NULL OR (TOTAL_INTERNACOES) IS NULL THEN NULL WHEN (TOTAL_INTERNACOES) <> 0 THEN CAST(OBITOS AS DOUBLE) / (TOTAL_INTERNACOES) WHEN (OBITOS) > 0 THEN CAST('inf' AS DOUBLE) WHEN (OBITOS) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_OBITOS
FROM s
