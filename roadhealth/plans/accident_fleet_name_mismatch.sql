-- Municipality-years whose accident name matches no fleet name of the same code and year.
WITH a AS (
  SELECT DISTINCT codigo_ibge AS cod, ano, municipio AS municipio_acidentes FROM traffic_accidents
  WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
),
f AS (
  SELECT DISTINCT codigo_ibge AS cod, ano, municipio AS municipio_frota FROM vehicle_fleet
  WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL
)
SELECT a.cod, a.ano, a.municipio_acidentes, f.municipio_frota
FROM a JOIN f ON a.cod = f.cod AND a.ano = f.ano
WHERE NOT EXISTS (
  SELECT 1 FROM f f2 WHERE f2.cod = a.cod AND f2.ano = a.ano AND f2.municipio_frota IS NOT DISTINCT FROM a.municipio_acidentes
)
