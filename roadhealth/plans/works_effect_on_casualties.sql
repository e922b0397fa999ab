-- Change of casualty rates around finished works, beside the municipality nearest in population that finished none.
WITH w AS (
    SELECT CAST(codigo_ibge AS BIGINT) AS code, CAST(ano_fim_obra AS BIGINT) AS y, count(DISTINCT id_obra) AS n
    FROM works_portfolio WHERE codigo_ibge IS NOT NULL AND ano_fim_obra IS NOT NULL GROUP BY 1, 2
),
rates AS (
    SELECT DISTINCT a.codigo_ibge AS code, a.ano, f.Populacao AS people,
        CAST(total_mortes + total_feridos AS DOUBLE) / f.Populacao * 100 AS rate
    FROM traffic_accidents a JOIN vehicle_fleet f ON f.codigo_ibge = a.codigo_ibge AND f.ano = a.ano
    WHERE f.Populacao > 0 AND total_mortes + total_feridos IS NOT NULL
),
changes AS (
    SELECT b.code, b.ano + 1 AS y, b.people, n.rate - b.rate AS change
    FROM rates b JOIN rates n ON n.code = b.code AND n.ano = b.ano + 2
),
controls AS (SELECT * FROM changes c WHERE NOT EXISTS (FROM w WHERE w.code = c.code AND w.y BETWEEN c.y - 1 AND c.y + 1)),
pairs AS (
    SELECT c.code, c.y, w.n, c.change, k.code AS control, k.change AS control_change,
        row_number() OVER (PARTITION BY c.code, c.y ORDER BY abs(k.people - c.people), k.code) AS place
    FROM changes c JOIN w USING (code, y) LEFT JOIN controls k ON k.y = c.y
)
SELECT code AS codigo_ibge, y AS ano, n AS TOTAL_OBRAS, change AS variacao, control AS codigo_controle,
    control_change AS variacao_controle, change - control_change AS efeito
FROM pairs WHERE place = 1
