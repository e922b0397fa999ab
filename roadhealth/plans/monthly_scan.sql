-- Raw rows of the requested (default) monthly files, tagged with the file's state, year and month.
SELECT n_aih, source_file, int_MUNCOD, ANO_CMPT, MES_CMPT, DIAGSEC1, NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 1), '') AS file_uf, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 2), '') AS BIGINT) AS file_ano, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 3), '') AS BIGINT) AS file_mes
FROM admissions WHERE regexp_matches(source_file, '^ETLSIH\.ST_(DF|RJ|SP)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$')
