-- Months of present files whose land-transport admissions exceed mean + 1.96 deviations of earlier years' same months.
WITH per_file AS (
    SELECT regexp_extract(source_file, '^ETLSIH\.ST_([A-Z]{2})_(\d+)_(\d+)_t\.csv$', ['uf', 'ano', 'mes']) AS f,
        count(*) FILTER (WHERE DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%') AS n_rows
    FROM admissions
    WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$')
    GROUP BY source_file
),
months AS (SELECT f.uf AS uf, f.ano::BIGINT AS ano, f.mes::BIGINT AS mes, n_rows FROM per_file),
history AS (
    SELECT m.uf, m.ano, m.mes, m.n_rows, count(e.n_rows) AS n_anos, avg(e.n_rows) AS mean, stddev_samp(e.n_rows) AS deviation
    FROM months m LEFT JOIN months e ON e.uf = m.uf AND e.mes = m.mes AND e.ano < m.ano
    GROUP BY m.uf, m.ano, m.mes, m.n_rows
)
SELECT uf, ano, mes, n_rows, n_anos,
    CASE WHEN n_anos >= 3 THEN mean END AS esperado,
    CASE WHEN n_anos >= 3 THEN mean + 1.96 * deviation END AS limite,
    CASE WHEN n_anos >= 3 THEN n_rows > mean + 1.96 * deviation END AS alerta
FROM history
