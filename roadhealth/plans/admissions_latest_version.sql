-- The latest version of every admission number, and how many files hold it. Among differing rows of the
-- latest file, the greatest (ANO_CMPT, MES_CMPT, int_MUNCOD, val_tot, def_cobranca) is taken.
WITH t AS (SELECT *, NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 1), '') AS file_uf, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 2), '') AS BIGINT) AS file_ano, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 3), '') AS BIGINT) AS file_mes FROM admissions WHERE n_aih IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY n_aih ORDER BY file_ano DESC NULLS LAST, file_mes DESC NULLS LAST,
                                 file_mtime DESC NULLS LAST, source_file DESC,
                                 ANO_CMPT DESC NULLS LAST, MES_CMPT DESC NULLS LAST, int_MUNCOD DESC NULLS LAST,
                                 val_tot DESC NULLS LAST, def_cobranca DESC NULLS LAST) AS rk,
            count(DISTINCT source_file) OVER (PARTITION BY n_aih) AS n_versions
  FROM t
)
SELECT n_aih, source_file, file_mtime AT TIME ZONE 'UTC' AS file_mtime, ANO_CMPT, MES_CMPT, int_MUNCOD, val_tot,
       def_cobranca, n_versions
FROM r WHERE rk = 1
