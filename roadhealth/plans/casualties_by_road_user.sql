-- Casualties per road-user type and their share, beside the vehicles of that type and their share of the fleet.
WITH v AS (
    SELECT codigo_ibge, ano, total_mortes, total_feridos,
        CASE WHEN lower(trim(tipo_vitima)) IN ('pedestre', 'ciclista', 'motociclista', 'automóvel', 'caminhão', 'ônibus')
            THEN lower(trim(tipo_vitima)) ELSE 'outros' END AS tipo
    FROM (SELECT DISTINCT * FROM accident_victims)
),
g AS (
    SELECT codigo_ibge, ano, tipo, CAST(sum(total_mortes) AS BIGINT) AS total_mortes, CAST(sum(total_feridos) AS BIGINT) AS total_feridos
    FROM v GROUP BY ALL
),
t AS (SELECT codigo_ibge, ano, sum(total_mortes + total_feridos) AS everyone FROM g GROUP BY ALL),
f AS (SELECT DISTINCT codigo_ibge, ano, TOTAL_VEICULOS, AUTOMOVEL, MOTOCICLETA, CAMINHAO, ONIBUS FROM vehicle_fleet),
j AS (
    SELECT *, total_mortes + total_feridos AS n,
        CASE tipo WHEN 'motociclista' THEN MOTOCICLETA WHEN 'automóvel' THEN AUTOMOVEL WHEN 'caminhão' THEN CAMINHAO WHEN 'ônibus' THEN ONIBUS END AS veiculos
    FROM g JOIN t USING (codigo_ibge, ano) LEFT JOIN f USING (codigo_ibge, ano)
)
SELECT codigo_ibge, ano, tipo, total_mortes, total_feridos, n AS TOTAL_DE_ACIDENTES,
    CAST(n AS DOUBLE) / nullif(everyone, 0) AS PERCENTUAL_ACIDENTES, veiculos,
    CAST(veiculos AS DOUBLE) / nullif(TOTAL_VEICULOS, 0) AS PERCENTUAL_FROTA,
    CAST(n AS DOUBLE) / nullif(veiculos, 0) * 100 AS TAXA_ACIDENTES_VEICULOS
FROM j
