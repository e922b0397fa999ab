-- Public works finished per municipality and completion year, nationwide.
SELECT substr(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR), 1, length(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR)) - 1) AS cod_sih, CAST(CAST(trunc(ano_fim_obra) AS BIGINT) AS VARCHAR) AS ano,
       count(*) AS TOTAL_OBRAS
FROM works_portfolio WHERE codigo_ibge IS NOT NULL AND ano_fim_obra IS NOT NULL
GROUP BY 1, 2
