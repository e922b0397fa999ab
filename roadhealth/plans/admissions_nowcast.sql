-- Admissions per state and month of admission, completed by the growth that earlier months showed after the same delay.
WITH a AS (
    SELECT regexp_extract(source_file, '_([A-Z]{2})_', 1) AS uf,
        (ano_internacao - 2015) * 12 + mes_internacao - 1 AS m,
        (regexp_extract(source_file, '_(\d+)_(\d+)_t', 1)::BIGINT - 2015) * 12 + regexp_extract(source_file, '_(\d+)_(\d+)_t', 2)::BIGINT - 1 AS p
    FROM admissions
    WHERE mes_internacao BETWEEN 1 AND 12 AND ano_internacao IS NOT NULL AND regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$')
        AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
),
n AS (SELECT uf, m, p - m AS d, count(*) AS n FROM a WHERE m BETWEEN 0 AND p GROUP BY ALL),
states AS (SELECT DISTINCT uf FROM n),
f AS (
    SELECT uf, k.d, coalesce(sum(n.n) FILTER (WHERE n.m <= 82 - k.d AND n.d <= k.d + 1)
        / nullif(sum(n.n) FILTER (WHERE n.m <= 82 - k.d AND n.d <= k.d), 0), 1) AS f
    FROM n CROSS JOIN (SELECT unnest(range(0, 83)) AS d) k GROUP BY ALL
),
months AS (
    SELECT s.uf, g.m, (SELECT coalesce(sum(n.n), 0) FROM n WHERE n.uf = s.uf AND n.m = g.m) AS known
    FROM states s CROSS JOIN (SELECT unnest(range(0, 84)) AS m) g
)
SELECT uf, 2015 + m // 12 AS ano, m % 12 + 1 AS mes, CAST(known AS BIGINT) AS processadas,
    CAST(known * coalesce((SELECT product(f.f) FROM f WHERE f.uf = months.uf AND f.d >= 83 - months.m), 1) AS DOUBLE) AS estimadas
FROM months
