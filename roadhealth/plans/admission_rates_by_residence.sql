-- Land-transport admissions by where patients live, where they are treated, and per 100 inhabitants.
WITH a AS (
    SELECT ANO_CMPT AS ano, int_MUNCOD AS treated, res_MUNCOD AS lives
    FROM admissions LEFT JOIN admission_residences USING (n_aih)
    WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$')
        AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
),
places AS (SELECT ano, lives AS code FROM a UNION SELECT ano, treated FROM a),
people AS (SELECT codigo_ibge // 10 AS code, ano, max(Populacao) AS Populacao FROM vehicle_fleet GROUP BY 1, 2),
r AS (SELECT ano, lives AS code, count(*) AS n, count(*) FILTER (WHERE treated <> lives) AS away FROM a GROUP BY 1, 2),
t AS (SELECT ano, treated AS code, count(*) AS n FROM a GROUP BY 1, 2)
SELECT CAST(code AS VARCHAR) AS cod_sih, ano, coalesce(r.n, 0) AS INTERNACOES_RESIDENTES, coalesce(away, 0) AS INTERNACOES_FORA,
    coalesce(t.n, 0) AS INTERNACOES_LOCAIS, Populacao,
    CAST(coalesce(r.n, 0) AS DOUBLE) / nullif(Populacao, 0) * 100 AS TAXA_INTERNACOES_POPULACAO
FROM places LEFT JOIN r USING (ano, code) LEFT JOIN t USING (ano, code) LEFT JOIN people USING (ano, code)
WHERE code IS NOT NULL
