-- Requested (default) state-year-month files that no admission row names.
WITH grid AS (
  SELECT uf, ano, mes, printf('ETLSIH.ST_%s_%d_%d_t.csv', uf, ano, mes) AS file_name
  FROM (SELECT unnest(['DF', 'RJ', 'SP']) AS uf)
  CROSS JOIN (SELECT CAST(unnest(range(2015, 2022)) AS BIGINT) AS ano)
  CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS BIGINT) AS mes)
)
SELECT uf, ano, mes, file_name FROM grid
WHERE file_name NOT IN (SELECT source_file FROM admissions WHERE source_file IS NOT NULL)
