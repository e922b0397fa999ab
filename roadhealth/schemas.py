"""Column names and types of the sources and of the silver layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 admission columns kept by the admission loader, in the loader's order, with their types.
ADMISSION_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("int_MUNCOD", T.LongType()),
    ("int_MUNNOME", T.StringType()),
    ("ANO_CMPT", T.LongType()),
    ("MES_CMPT", T.StringType()),
    ("def_sexo", T.StringType()),
    ("val_sh", T.DoubleType()),
    ("val_sp", T.DoubleType()),
    ("val_tot", T.DoubleType()),
    ("val_uti", T.DoubleType()),
    ("diag_princ", T.StringType()),
    ("idade", T.LongType()),
    ("raca_cor", T.StringType()),
    ("int_capital", T.StringType()),
    ("int_sigla_uf", T.StringType()),
    ("int_codigo_uf", T.StringType()),
    ("int_regiao", T.StringType()),
    ("int_nome_uf", T.StringType()),
    ("dia_semana_internacao", T.StringType()),
    ("ano_internacao", T.LongType()),
    ("mes_internacao", T.LongType()),
    ("def_procedimento_realizado", T.StringType()),
    ("def_procedimento_solicitado", T.StringType()),
    ("def_leitos", T.StringType()),
    ("def_diag_princ_cap", T.StringType()),
    ("def_diag_princ_grupo", T.StringType()),
    ("def_diag_secun_grupo", T.StringType()),
    ("def_diag_princ_cat", T.StringType()),
    ("def_diag_secun_cat", T.StringType()),
    ("def_diag_princ_subcat", T.StringType()),
    ("def_car_int", T.StringType()),
    ("def_cobranca", T.StringType()),
    ("def_morte", T.StringType()),
    ("def_raca_cor", T.StringType()),
    ("def_idade_pub", T.StringType()),
    ("DIAGSEC1", T.StringType()),
)
ADMISSION_COLUMN_NAMES: tuple[str, ...] = tuple(n for n, _ in ADMISSION_COLUMNS)

# Silver admissions: the 35 columns plus the state taken from the file name (the partition column).
SILVER_ADMISSIONS = T.StructType(
    [T.StructField(n, t) for n, t in ADMISSION_COLUMNS] + [T.StructField("uf", T.StringType())]
)

# Columns that describe where a raw admission row came from.
SOURCE_FILE = "source_file"
FILE_MTIME = "file_mtime"
ADMISSION_NUMBER = "n_aih"

# Raw admission rows as they arrive: file bookkeeping, the 35 kept columns and extra source columns
# that the loader drops.
RAW_ADMISSIONS = T.StructType(
    [
        T.StructField(ADMISSION_NUMBER, T.LongType()),
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(FILE_MTIME, T.TimestampType()),
    ]
    + [T.StructField(n, t) for n, t in ADMISSION_COLUMNS]
    + [
        T.StructField("CNES", T.StringType()),
        T.StructField("DT_INTER", T.StringType()),
        T.StructField("DT_SAIDA", T.StringType()),
        T.StructField("DIAS_PERM", T.LongType()),
        T.StructField("OBSERVACAO", T.StringType()),
    ]
)

# Declared column types of the other raw files, by plain column name. Columns not listed here are text.
RAW_ACCIDENTS: dict[str, T.DataType] = {
    "codigo_ibge": T.LongType(),
    "ano": T.LongType(),
    "Populacao": T.LongType(),
    "total_mortes": T.LongType(),
    "total_feridos": T.LongType(),
}
RAW_FLEET: dict[str, T.DataType] = {
    "codigo_ibge": T.LongType(),
    "ano": T.LongType(),
    "Populacao": T.LongType(),
    "TOTAL_VEICULOS": T.LongType(),
    "AUTOMOVEL": T.LongType(),
    "MOTOCICLETA": T.LongType(),
    "CAMINHAO": T.LongType(),
    "ONIBUS": T.LongType(),
}
RAW_WORKS: dict[str, T.DataType] = {
    "id_obra": T.LongType(),
    "codigo_ibge": T.DoubleType(),
    "ano_inicio_obra": T.DoubleType(),
    "ano_fim_obra": T.DoubleType(),
    "valor_investimento": T.DoubleType(),
}
RAW_DEATH_COUNTS: dict[str, T.DataType] = {"cod": T.LongType(), "periodo": T.LongType(), "valor": T.LongType()}
RAW_DEATH_RATES: dict[str, T.DataType] = {**RAW_DEATH_COUNTS, "valor": T.DoubleType()}

# Names of the twelve transport-death measures in the wide table, in column order: the base count
# keeps its own column name ``valor``; five more counts and six rates follow.
COUNT_MEASURES: tuple[tuple[str, str], ...] = (
    ("mulheres", "total_mulheres"),
    ("homens", "total_homens"),
    ("jovens", "total_jovens"),
    ("jovens_homens", "total_jovens_homens"),
    ("jovens_mulheres", "total_jovens_mulheres"),
)
RATE_MEASURES: tuple[tuple[str, str], ...] = (
    ("total", "taxa_transporte"),
    ("mulheres", "taxa_mulheres"),
    ("homens", "taxa_homens"),
    ("jovens", "taxa_jovens"),
    ("jovens_homens", "taxa_jovens_homens"),
    ("jovens_mulheres", "taxa_jovens_mulheres"),
)
BASE_SERIES = "total"
SIDE_MEASURES: tuple[str, ...] = tuple(m for _, m in COUNT_MEASURES) + tuple(m for _, m in RATE_MEASURES)

# Raw CSV file names of the twelve death series, by measure name (counts, then rates).
SERIES_FILE_NAMES: dict[str, str] = {
    "valor": "bitos-em-acidentes-de-transporte.csv",
    "total_mulheres": "bitos-em-acidentes-de-transporte-mulheres.csv",
    "total_homens": "bitos-em-acidentes-de-transporte-homens.csv",
    "total_jovens": "bitos-em-acidentes-de-transporte-de-jovens.csv",
    "total_jovens_homens": "bitos-em-acidentes-de-transporte-de-jovens-homens.csv",
    "total_jovens_mulheres": "bitos-em-acidentes-de-transporte-de-jovens-mulheres.csv",
    "taxa_transporte": "taxa-de-obitos-em-acidentes-de-transporte.csv",
    "taxa_mulheres": "taxa-de-obitos-em-acidentes-de-transporte-mulheres.csv",
    "taxa_homens": "taxa-de-obitos-em-acidentes-de-transporte-homens.csv",
    "taxa_jovens": "taxa-de-obitos-em-acidentes-de-transporte-de-jovens.csv",
    "taxa_jovens_homens": "taxa-de-obitos-em-acidentes-de-transporte-de-jovens-homens.csv",
    "taxa_jovens_mulheres": "taxa-de-obitos-em-acidentes-de-transporte-de-jovens-mulheres.csv",
}

# Spellings of the raw SIMU and IPEA headers, and the plain names the project tables use for them.
RAW_HEADER_NAMES: dict[str, str] = {
    "Código IBGE": "codigo_ibge",
    "Município": "municipio",
    "período": "periodo",
}
