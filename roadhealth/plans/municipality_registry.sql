WITH named AS (
    SELECT int_MUNCOD::VARCHAR AS cod_sih, int_MUNNOME AS municipio, NULL AS UF FROM admissions
    UNION ALL SELECT (codigo_ibge // 10)::VARCHAR, municipio, UF FROM vehicle_fleet
    UNION ALL SELECT (codigo_ibge // 10)::VARCHAR, municipio, UF FROM traffic_accidents
    UNION ALL SELECT (codigo_ibge::BIGINT // 10)::VARCHAR, municipio, UF FROM works_portfolio
    UNION ALL SELECT (cod // 10)::VARCHAR, nome, NULL FROM death_counts
    UNION ALL SELECT (cod // 10)::VARCHAR, nome, NULL FROM death_rates
),
codes AS (SELECT DISTINCT cod_sih FROM named WHERE cod_sih IS NOT NULL),
names AS (
    SELECT cod_sih, municipio, row_number() OVER (PARTITION BY cod_sih ORDER BY count(*) DESC, municipio) AS place
    FROM named WHERE municipio IS NOT NULL GROUP BY cod_sih, municipio
),
states AS (
    SELECT cod_sih, UF, row_number() OVER (PARTITION BY cod_sih ORDER BY count(*) DESC, UF) AS place
    FROM named WHERE UF IS NOT NULL GROUP BY cod_sih, UF
),
spellings AS (SELECT cod_sih, count(*) AS n FROM names GROUP BY cod_sih)
SELECT cod_sih, municipio, UF, coalesce(n, 0) AS n_grafias
FROM codes
LEFT JOIN (FROM names WHERE place = 1) USING (cod_sih)
LEFT JOIN (FROM states WHERE place = 1) USING (cod_sih)
LEFT JOIN spellings USING (cod_sih)
