-- Admission-fleet pairs counted per municipality name, year, fleet size and population.
SELECT int_MUNNOME, ano, TOTAL_VEICULOS, Populacao, count(*) AS TOTAL_INTERNACOES
FROM (
  SELECT a.n_aih, a.source_file, CAST(a.int_MUNCOD AS VARCHAR) AS cod_sih, a.int_MUNNOME, a.ANO_CMPT AS ano,
         f.TOTAL_VEICULOS, f.Populacao
  FROM admissions a JOIN vehicle_fleet f
    ON CAST(a.int_MUNCOD AS VARCHAR) = substr(CAST(f.codigo_ibge AS VARCHAR), 1, length(CAST(f.codigo_ibge AS VARCHAR)) - 1) AND a.ANO_CMPT = f.ano
  WHERE regexp_matches(a.source_file, '^ETLSIH\.ST_(AC|AL|AM|AP|BA|CE|DF|ES|GO|MA|MG|MS|MT|PA|PB|PE|PI|PR|RJ|RN|RO|RR|RS|SC|SE|SP|TO)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND a.DIAGSEC1 LIKE 'V%' AND a.DIAGSEC1 NOT LIKE 'V9%'
) p
WHERE int_MUNNOME IS NOT NULL AND ano IS NOT NULL AND TOTAL_VEICULOS IS NOT NULL AND Populacao IS NOT NULL
GROUP BY 1, 2, 3, 4
