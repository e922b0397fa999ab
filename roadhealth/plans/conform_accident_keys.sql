-- Silver accident rows with the 6-digit key.
WITH mi AS (
  SELECT b.cod, b.nome, b.periodo, b.valor, s1.valor AS total_mulheres, s2.valor AS total_homens, s3.valor AS total_jovens, s4.valor AS total_jovens_homens, s5.valor AS total_jovens_mulheres, s6.valor AS taxa_transporte, s7.valor AS taxa_mulheres, s8.valor AS taxa_homens, s9.valor AS taxa_jovens, s10.valor AS taxa_jovens_homens, s11.valor AS taxa_jovens_mulheres
  FROM (SELECT cod, nome, periodo, valor FROM death_counts WHERE serie = 'total' AND periodo BETWEEN 2010 AND 2020 AND cod IN (3304557, 5300108, 3550308)) b
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'mulheres') s1
    ON s1.cod = b.cod AND s1.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'homens') s2
    ON s2.cod = b.cod AND s2.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens') s3
    ON s3.cod = b.cod AND s3.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens_homens') s4
    ON s4.cod = b.cod AND s4.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_counts WHERE serie = 'jovens_mulheres') s5
    ON s5.cod = b.cod AND s5.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'total') s6
    ON s6.cod = b.cod AND s6.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'mulheres') s7
    ON s7.cod = b.cod AND s7.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'homens') s8
    ON s8.cod = b.cod AND s8.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens') s9
    ON s9.cod = b.cod AND s9.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens_homens') s10
    ON s10.cod = b.cod AND s10.periodo = b.periodo
  LEFT JOIN (SELECT cod, periodo, valor FROM death_rates WHERE serie = 'jovens_mulheres') s11
    ON s11.cod = b.cod AND s11.periodo = b.periodo
),
la AS (
  SELECT a.codigo_ibge AS cod, a.municipio, a.UF, a.ano, a.Populacao, a.total_mortes, a.total_feridos,
         mi.nome, mi.valor, mi.total_mulheres, mi.total_homens, mi.total_jovens, mi.total_jovens_homens,
         mi.total_jovens_mulheres, mi.taxa_transporte, mi.taxa_mulheres, mi.taxa_homens, mi.taxa_jovens,
         mi.taxa_jovens_homens, mi.taxa_jovens_mulheres
  FROM traffic_accidents a JOIN mi ON a.codigo_ibge = mi.cod AND a.ano = mi.periodo WHERE a.codigo_ibge IN (3304557, 5300108, 3550308)
)
SELECT *, substr(CAST(cod AS VARCHAR), 1, length(CAST(cod AS VARCHAR)) - 1) AS cod_sih FROM la
