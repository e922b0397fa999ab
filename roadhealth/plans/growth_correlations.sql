-- Pearson correlations of yearly growth factors and responses over municipality-years that have finite values of both.
WITH
    fleet_growth AS (
        WITH d AS (
          SELECT DISTINCT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao FROM vehicle_fleet
          WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
        ),
        w AS (SELECT *, last_value(TOTAL_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc, last_value(TOTAL_VEICULOS IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vp, last_value(Populacao IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pc, last_value(Populacao IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pp FROM d)
        SELECT codigo_ibge, ano, municipio, TOTAL_VEICULOS, Populacao,
          (CASE WHEN (vc) IS NULL OR (vp) IS NULL THEN NULL WHEN (vp) <> 0 THEN CAST(vc AS DOUBLE) / (vp) WHEN (vc) > 0 THEN CAST('inf' AS DOUBLE) WHEN (vc) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS vehicles_change,
          (CASE WHEN (pc) IS NULL OR (pp) IS NULL THEN NULL WHEN (pp) <> 0 THEN CAST(pc AS DOUBLE) / (pp) WHEN (pc) > 0 THEN CAST('inf' AS DOUBLE) WHEN (pc) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS population_change
        FROM w
    ),
    works_finished_per_year AS (
        SELECT substr(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR), 1, length(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR)) - 1) AS cod_sih, CAST(CAST(trunc(ano_fim_obra) AS BIGINT) AS VARCHAR) AS ano,
               count(*) AS TOTAL_OBRAS
        FROM works_portfolio WHERE codigo_ibge IS NOT NULL AND ano_fim_obra IS NOT NULL
        GROUP BY 1, 2
    ),
    admissions_growth AS (
        WITH c AS (
          SELECT CAST(int_MUNCOD AS VARCHAR) AS cod_sih, ANO_CMPT AS ano, int_MUNNOME, count(*) AS TOTAL_INTERNACOES
          FROM admissions
          WHERE regexp_matches(source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
            AND int_MUNCOD IS NOT NULL AND ANO_CMPT IS NOT NULL AND int_MUNNOME IS NOT NULL
          GROUP BY 1, 2, 3
        ),
        l AS (SELECT *, lag(TOTAL_INTERNACOES) OVER (PARTITION BY cod_sih, int_MUNNOME ORDER BY ano) AS prev FROM c)
        SELECT cod_sih, ano, int_MUNNOME, TOTAL_INTERNACOES,
          (CASE WHEN (TOTAL_INTERNACOES) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(TOTAL_INTERNACOES AS DOUBLE) / (prev) WHEN (TOTAL_INTERNACOES) > 0 THEN CAST('inf' AS DOUBLE) WHEN (TOTAL_INTERNACOES) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_INTERNACOES
        FROM l
    ),
    casualty_growth AS (
        WITH d AS (
          SELECT DISTINCT codigo_ibge, ano, municipio, total_mortes, total_feridos,
                 total_mortes + total_feridos AS TOTAL_DE_ACIDENTES
          FROM traffic_accidents WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
        ),
        w AS (SELECT *, last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur, last_value(TOTAL_DE_ACIDENTES IGNORE NULLS) OVER (PARTITION BY codigo_ibge ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
        SELECT codigo_ibge, ano, municipio, total_mortes, total_feridos, TOTAL_DE_ACIDENTES,
          (CASE WHEN (total_mortes) IS NULL OR (total_feridos) IS NULL THEN NULL WHEN (total_feridos) <> 0 THEN CAST(total_mortes AS DOUBLE) / (total_feridos) WHEN (total_mortes) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total_mortes) < 0 THEN CAST('-inf' AS DOUBLE) END) * 100 AS TAXA_FERIDOS_MORTES,
          (CASE WHEN (cur) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN CAST(cur AS DOUBLE) / (prev) WHEN (cur) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cur) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS PERCENTUAL_AUMENTO_ACIDENTES
        FROM w
    ),
    factors AS (
        SELECT (codigo_ibge // 10)::VARCHAR AS cod_sih, ano, 'vehicles_change' AS fator, vehicles_change AS x FROM fleet_growth
        UNION ALL SELECT (codigo_ibge // 10)::VARCHAR, ano, 'population_change', population_change FROM fleet_growth
        UNION ALL SELECT cod_sih, ano::BIGINT, 'TOTAL_OBRAS', TOTAL_OBRAS FROM works_finished_per_year
    ),
    responses AS (
        SELECT cod_sih, ano, 'PERCENTUAL_AUMENTO_INTERNACOES' AS resposta, PERCENTUAL_AUMENTO_INTERNACOES AS y FROM admissions_growth
        UNION ALL
        SELECT (codigo_ibge // 10)::VARCHAR, ano, 'PERCENTUAL_AUMENTO_ACIDENTES', PERCENTUAL_AUMENTO_ACIDENTES FROM casualty_growth
    ),
    pairs AS (SELECT fator, resposta, x, y FROM factors JOIN responses USING (cod_sih, ano) WHERE isfinite(x) AND isfinite(y))
SELECT fator, resposta, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlacao
FROM (SELECT DISTINCT fator FROM factors) CROSS JOIN (SELECT DISTINCT resposta FROM responses) LEFT JOIN pairs USING (fator, resposta)
GROUP BY fator, resposta
