-- Raw admission rows set aside, with the first failing check.
WITH t AS (
  SELECT *, NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 1), '') AS file_uf, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 2), '') AS BIGINT) AS file_ano, CAST(NULLIF(regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv$', 3), '') AS BIGINT) AS file_mes,
    CASE WHEN regexp_full_match(trim(MES_CMPT), '[0-9]+') THEN TRY_CAST(trim(MES_CMPT) AS BIGINT) END AS m
  FROM admissions
),
r AS (
  SELECT n_aih, source_file,
    CASE WHEN int_MUNCOD IS NULL THEN 'no_municipality'
         WHEN ANO_CMPT IS DISTINCT FROM file_ano THEN 'year_mismatch'
         WHEN m IS NULL OR m IS DISTINCT FROM file_mes THEN 'month_mismatch'
         WHEN idade IS NOT NULL AND (idade < 0 OR idade > 130) THEN 'bad_age'
    END AS reason
  FROM t
)
SELECT n_aih, source_file, reason FROM r WHERE reason IS NOT NULL
