WITH named AS (
    SELECT int_MUNCOD::VARCHAR AS cod_sih, int_MUNNOME AS municipio, NULL AS UF FROM admissions
    UNION ALL SELECT (codigo_ibge // 10)::VARCHAR, municipio, UF FROM vehicle_fleet
    UNION ALL SELECT (codigo_ibge // 10)::VARCHAR, municipio, UF FROM traffic_accidents
    UNION ALL SELECT (codigo_ibge::BIGINT // 10)::VARCHAR, municipio, UF FROM works_portfolio
    UNION ALL SELECT (cod // 10)::VARCHAR, nome, NULL FROM death_counts
    UNION ALL SELECT (cod // 10)::VARCHAR, nome, NULL FROM death_rates
),
names AS (
    SELECT cod_sih, municipio FROM named WHERE municipio IS NOT NULL GROUP BY cod_sih, municipio
    QUALIFY row_number() OVER (PARTITION BY cod_sih ORDER BY count(*) DESC, municipio) = 1
),
states AS (
    SELECT cod_sih, UF FROM named WHERE UF IS NOT NULL GROUP BY cod_sih, UF
    QUALIFY row_number() OVER (PARTITION BY cod_sih ORDER BY count(*) DESC, UF) = 1
),
adm AS (
    SELECT int_MUNCOD::VARCHAR AS cod_sih, ANO_CMPT AS ano, count(*) AS n FROM admissions
    WHERE regexp_matches(source_file, '^ETLSIH\.ST_[A-Z]{2}_20(15|16|17|18|19|20|21)_(1[0-2]|[1-9])_t\.csv$')
        AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
    GROUP BY ALL
),
works AS (
    SELECT (codigo_ibge::BIGINT // 10)::VARCHAR AS cod_sih, ano_fim_obra::BIGINT AS ano, count(*) AS n FROM works_portfolio GROUP BY ALL
),
fleet AS (SELECT DISTINCT (codigo_ibge // 10)::VARCHAR AS cod_sih, ano, Populacao, TOTAL_VEICULOS FROM vehicle_fleet),
accidents AS (SELECT DISTINCT (codigo_ibge // 10)::VARCHAR AS cod_sih, ano, total_mortes, total_feridos FROM traffic_accidents),
deaths AS (
    SELECT (cod // 10)::VARCHAR AS cod_sih, periodo AS ano, max(valor) AS obitos FROM death_counts WHERE serie = 'total' GROUP BY ALL
),
spine AS (
    SELECT cod_sih, ano FROM adm UNION SELECT cod_sih, ano FROM works UNION SELECT cod_sih, ano FROM fleet
    UNION SELECT cod_sih, ano FROM accidents UNION SELECT cod_sih, ano FROM deaths
)
SELECT cod_sih, ano, municipio, UF, coalesce(adm.n, 0) AS TOTAL_INTERNACOES, coalesce(works.n, 0) AS TOTAL_OBRAS,
    Populacao, TOTAL_VEICULOS, total_mortes, total_feridos, obitos AS obitos_serie
FROM spine LEFT JOIN names USING (cod_sih) LEFT JOIN states USING (cod_sih)
LEFT JOIN adm USING (cod_sih, ano) LEFT JOIN works USING (cod_sih, ano) LEFT JOIN fleet USING (cod_sih, ano)
LEFT JOIN accidents USING (cod_sih, ano) LEFT JOIN deaths USING (cod_sih, ano)
WHERE cod_sih IS NOT NULL AND ano BETWEEN 2015 AND 2021
