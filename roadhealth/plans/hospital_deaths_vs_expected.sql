-- Each hospital's deaths and the sum of its patients' risks, a risk being the share of deaths among like patients.
WITH a AS (
    SELECT CNES, coalesce(lower(trim(def_morte)) = 'sim', false)::INT AS died,
        avg(coalesce(lower(trim(def_morte)) = 'sim', false)::INT)
            OVER (PARTITION BY def_idade_pub, lower(trim(def_sexo)), def_diag_princ_grupo) AS risk
    FROM admissions
    WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$')
        AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
)
SELECT CNES, count(*) AS TOTAL_INTERNACOES, CAST(sum(died) AS BIGINT) AS obitos, sum(risk) AS obitos_esperados,
    sum(died) / nullif(sum(risk), 0) AS razao
FROM a WHERE CNES IS NOT NULL GROUP BY CNES
