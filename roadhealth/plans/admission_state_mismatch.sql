-- Admissions whose recorded state is null or differs from the state of their file.
SELECT n_aih, source_file, file_uf, int_sigla_uf FROM (SELECT *, NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 1), '') AS file_uf, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 2), '') AS BIGINT) AS file_ano, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 3), '') AS BIGINT) AS file_mes FROM admissions)
WHERE int_sigla_uf IS NULL OR upper(trim(int_sigla_uf)) IS DISTINCT FROM file_uf
