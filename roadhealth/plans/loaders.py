"""Loaders: raw sources to the Parquet silver layer.

Each loader is a lazy selection over a raw source followed by one write. The admission loader reads
the monthly files of the requested states, years and months, keeps land-transport admissions of the
requested municipalities and writes them partitioned by the state of the file name, replacing every
requested state whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.config import DEFAULT, JobConfig
from roadhealth.functions.files import file_state
from roadhealth.operators.filters import (
    filter_diagnosis,
    filter_municipalities,
    rename_columns,
    require_columns,
    select_columns,
)
from roadhealth.plans.indicators import WIDE_COLUMNS, mortality_indicators
from roadhealth.schemas import ADMISSION_COLUMN_NAMES, RAW_HEADER_NAMES, SILVER_ADMISSIONS, SOURCE_FILE
from roadhealth.sources.files import missing_months, select_requested_files
from roadhealth.sources.parquet import parquet_scan, parquet_sink, partitioned_sink

ACCIDENT_COLUMNS = ("codigo_ibge", "municipio", "ano", "Populacao", "total_mortes", "total_feridos")
FLEET_COLUMNS = ("codigo_ibge", "municipio", "ano", "Populacao", "TOTAL_VEICULOS")
WORKS_COLUMNS = ("codigo_ibge", "ano_fim_obra")


def land_transport_rows(raw: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Raw admission rows of the requested files passing the diagnosis and municipality filters.

    Every filter is a plain predicate on a raw column (an ``IN`` list of file names, two prefix tests
    and an ``IN`` list of codes), so Spark pushes them all into the scan. Rows with a null municipality
    are kept when no municipality list is given.
    """
    rows = select_requested_files(raw, cfg.state_list, cfg.admission_years, cfg.months)
    rows = filter_diagnosis(rows, "DIAGSEC1", cfg.diagnosis_prefix, cfg.excluded_prefix)
    if cfg.municipality_keys is not None:
        rows = filter_municipalities(rows, "int_MUNCOD", cfg.municipality_keys)
    return rows


def select_admissions(raw: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Land-transport admissions of the requested files and municipalities: 35 columns and ``uf``.

    ``uf`` is the state of the file name, even when the row's own ``int_sigla_uf`` differs. Column
    names are matched case-insensitively and spelled as in the silver schema.
    """
    rows = select_columns(raw, ADMISSION_COLUMN_NAMES + (SOURCE_FILE,), "admissions")
    rows = land_transport_rows(rows, cfg)
    return rows.select(*ADMISSION_COLUMN_NAMES, file_state(F.col(SOURCE_FILE)).alias("uf"))


@dataclass
class AdmissionLoad:
    table: DataFrame
    missing: DataFrame
    written_states: set[str]


def load_admissions(
    raw: DataFrame, silver_path: str, cfg: JobConfig = DEFAULT, report_path: str | None = None
) -> AdmissionLoad:
    """Write selected admissions to ``silver_path`` partitioned by ``uf``, replacing requested states.

    A requested state that yields no rows is emptied; states not requested are left untouched.
    Requested files that are absent are reported (and written to ``report_path`` when given) and the
    load goes on without them.
    """
    spark = raw.sparkSession
    missing = missing_months(raw, cfg.state_list, cfg.admission_years, cfg.months)
    if report_path is not None:
        parquet_sink(missing, report_path)
        missing = spark.read.parquet(report_path)
    written = write_admissions(raw, silver_path, cfg)
    return AdmissionLoad(read_silver_admissions(spark, silver_path), missing, written)


def write_admissions(raw: DataFrame, silver_path: str, cfg: JobConfig = DEFAULT) -> set[str]:
    """Write selected admissions partitioned by ``uf``, replacing requested states; returns those that got rows."""
    return partitioned_sink(select_admissions(raw, cfg), silver_path, "uf", replace=cfg.state_list)


def read_silver_admissions(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver admission table across all state partitions (no rows if it does not exist yet)."""
    return parquet_scan(spark, silver_path, SILVER_ADMISSIONS)


def _plain(df: DataFrame) -> DataFrame:
    """The frame with raw header spellings ("Código IBGE", "Município") renamed to plain names."""
    return rename_columns(df, RAW_HEADER_NAMES)


def code_column(df: DataFrame) -> str:
    """The frame's own name for the 7-digit code: ``codigo_ibge`` or the raw "Código IBGE"."""
    for c in df.columns:
        if c.lower() == "codigo_ibge" or RAW_HEADER_NAMES.get(c) == "codigo_ibge":
            return c
    raise ValueError(f"no municipality code column in {df.columns}")


def select_fleet(raw: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Fleet rows of the configured municipalities, all columns and names unchanged; null codes dropped."""
    require_columns(_plain(raw), FLEET_COLUMNS, "fleet")
    return filter_municipalities(raw, code_column(raw), cfg.municipalities)


def select_works(raw: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Works rows whose code numerically equals a configured code, all columns unchanged."""
    require_columns(_plain(raw), WORKS_COLUMNS, "works portfolio")
    return filter_municipalities(raw, code_column(raw), cfg.municipalities)


def load_fleet(raw: DataFrame, silver_path: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Write the fleet rows of the configured municipalities as Snappy Parquet and read them back."""
    parquet_sink(select_fleet(raw, cfg), silver_path)
    return raw.sparkSession.read.parquet(silver_path)


def load_works(raw: DataFrame, silver_path: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Write the works rows of the configured municipalities as Snappy Parquet and read them back."""
    parquet_sink(select_works(raw, cfg), silver_path)
    return raw.sparkSession.read.parquet(silver_path)


def enrich_accidents(
    accidents: DataFrame, series: Mapping[str, DataFrame], cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Accident rows paired with the wide death-measure rows of their municipality and year.

    The code is renamed ``cod``. Accident rows without a measure row are dropped (so only years of the
    death series with a base row remain); repeated keys on either side multiply rows. Columns: every
    accident column in its order, unknown ones included, then ``nome``, ``valor`` and the eleven
    measures.
    """
    require_columns(_plain(accidents), ACCIDENT_COLUMNS, "accidents")
    code = code_column(accidents)
    acc = filter_municipalities(accidents, code, cfg.municipalities).withColumnRenamed(code, "cod")
    wide = mortality_indicators(series, cfg.municipalities, cfg.series_years, cfg.broadcast_max_rows)
    measures = wide.withColumnRenamed("cod", "m_cod").withColumnRenamed("periodo", "m_periodo")
    joined = acc.join(
        measures,
        (F.col("cod") == F.col("m_cod")) & (F.col(_year_column(acc)) == F.col("m_periodo")),
        "inner",
    )
    extra = [c for c in WIDE_COLUMNS if c not in ("cod", "periodo")]
    return joined.select(*[F.col(f"`{c}`") for c in acc.columns], *extra)


def _year_column(df: DataFrame) -> str:
    return next(c for c in df.columns if c.lower() == "ano")


def load_accidents(
    accidents: DataFrame,
    series: Mapping[str, DataFrame],
    silver_path: str,
    cfg: JobConfig = DEFAULT,
) -> DataFrame:
    """Write the enriched accident rows as Parquet, replacing earlier output, and read them back."""
    parquet_sink(enrich_accidents(accidents, series, cfg), silver_path)
    return accidents.sparkSession.read.parquet(silver_path)
