-- Cost of land-transport admissions per state of the file, processing year and age band.
WITH s AS (
  SELECT regexp_extract(source_file, '_([A-Z]{2})_', 1) AS uf, ANO_CMPT AS ano, def_idade_pub, count(*) AS TOTAL_INTERNACOES,
         sum(CAST(val_tot AS DECIMAL(20, 2))) AS total, count(val_tot) AS with_cost
  FROM admissions
  WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
  GROUP BY 1, 2, 3
)
SELECT uf, ano, def_idade_pub, TOTAL_INTERNACOES, CAST(total AS DOUBLE) AS CUSTO_TOTAL,
  CAST(total AS DOUBLE) / nullif(with_cost, 0) AS CUSTO_MEDIO,
  CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY uf, ano) AS DOUBLE), 0) AS PERCENTUAL_CUSTO
FROM s
