-- Land-transport admissions (secondary diagnosis V01-V89) of every file.
SELECT n_aih, source_file, int_MUNCOD, ANO_CMPT, DIAGSEC1 FROM admissions WHERE DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
