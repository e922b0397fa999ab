-- Works rows of the default municipalities with the 6-digit key and the completion year as text.
SELECT *, substr(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR), 1, length(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR)) - 1) AS cod_sih,
       CAST(CAST(trunc(ano_fim_obra) AS BIGINT) AS VARCHAR) AS ano_fim_texto
FROM works_portfolio WHERE codigo_ibge IN (3304557, 5300108, 3550308)
