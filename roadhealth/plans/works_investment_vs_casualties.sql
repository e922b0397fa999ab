-- Works finished and money invested per municipality and year beside that and the next year's casualties.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_obra) AS k FROM works_portfolio
    WHERE codigo_ibge IS NOT NULL AND ano_fim_obra IS NOT NULL
  ) WHERE k = 1
),
done AS (
  SELECT substr(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR), 1, length(CAST(CAST(trunc(codigo_ibge) AS BIGINT) AS VARCHAR)) - 1) AS cod_sih, CAST(trunc(ano_fim_obra) AS BIGINT) AS ano,
         count(*) AS OBRAS, CAST(sum(CAST(valor_investimento AS DECIMAL(20, 2))) AS DOUBLE) AS INVESTIMENTO
  FROM p GROUP BY 1, 2
),
acc AS (
  SELECT substr(CAST(codigo_ibge AS VARCHAR), 1, length(CAST(codigo_ibge AS VARCHAR)) - 1) AS cod_sih, ano, CAST(sum(total_mortes + total_feridos) AS BIGINT) AS casualties
  FROM (SELECT DISTINCT ON (codigo_ibge, ano) * FROM traffic_accidents WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL)
  GROUP BY 1, 2
)
SELECT d.cod_sih, d.ano, d.OBRAS, d.INVESTIMENTO, a.casualties AS ACIDENTES_ANO, n.casualties AS ACIDENTES_ANO_SEGUINTE,
  (CASE WHEN (n.casualties) IS NULL OR (a.casualties) IS NULL THEN NULL WHEN (a.casualties) <> 0 THEN CAST(n.casualties AS DOUBLE) / (a.casualties) WHEN (n.casualties) > 0 THEN CAST('inf' AS DOUBLE) WHEN (n.casualties) < 0 THEN CAST('-inf' AS DOUBLE) END) - 1 AS VARIACAO_ACIDENTES
FROM done d
LEFT JOIN acc a ON a.cod_sih = d.cod_sih AND a.ano = d.ano
LEFT JOIN acc n ON n.cod_sih = d.cod_sih AND n.ano = d.ano + 1
