-- Silver admissions (default load) with renamed keys and the 6-digit code as text.
SELECT int_MUNCOD AS cod, int_MUNNOME, ANO_CMPT AS ano, MES_CMPT, def_sexo, val_sh, val_sp, val_tot, val_uti, diag_princ, idade, raca_cor, int_capital, int_sigla_uf, int_codigo_uf, int_regiao, int_nome_uf, dia_semana_internacao, ano_internacao, mes_internacao, def_procedimento_realizado, def_procedimento_solicitado, def_leitos, def_diag_princ_cap, def_diag_princ_grupo, def_diag_secun_grupo, def_diag_princ_cat, def_diag_secun_cat, def_diag_princ_subcat, def_car_int, def_cobranca, def_morte, def_raca_cor, def_idade_pub, DIAGSEC1, regexp_extract(source_file, '^ETLSIH\.ST_([A-Za-z]{2})_', 1) AS uf, CAST(int_MUNCOD AS VARCHAR) AS cod_sih FROM admissions
WHERE regexp_matches(source_file, '^ETLSIH\.ST_(DF|RJ|SP)_20(1[5-9]|2[01])_([1-9]|1[0-2])_t\.csv$') AND int_MUNCOD IN (330455, 530010, 355030) AND DIAGSEC1 LIKE 'V%' AND DIAGSEC1 NOT LIKE 'V9%'
