-- Land-transport admissions per state file over the national 2015-2021 grid, absent files included.
WITH grid AS (
  SELECT uf, ano, mes, printf('ETLSIH.ST_%s_%d_%d_t.csv', uf, ano, mes) AS file_name
  FROM (SELECT unnest(['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO']) AS uf)
  CROSS JOIN (SELECT CAST(unnest(range(2015, 2022)) AS BIGINT) AS ano)
  CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS BIGINT) AS mes)
),
per_file AS (
  SELECT source_file, count(*) FILTER (WHERE DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%') AS n FROM admissions GROUP BY source_file
)
SELECT g.uf, g.ano, g.mes, p.source_file IS NOT NULL AS file_present, CAST(coalesce(p.n, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN per_file p ON p.source_file = g.file_name
