"""Data-quality checks on the raw sources.

Repeated admission rows, admissions filed under another state, rows whose municipality, period or age
cannot be trusted, keys that the wide death-series join would null out, multiply or drop, and
municipality names that the accidents-versus-fleet join cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadhealth.operators.sets import union_all
from roadhealth.schemas import BASE_SERIES, COUNT_MEASURES, RATE_MEASURES
from roadhealth.sources.files import tag_files

def duplicate_admission_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (nulls equal to nulls) with at least two members.

    Rows are told apart by their number, their file and 128 bits of hash over all columns and over which of
    them are null, so one narrow aggregation does at any size and no long free text is shuffled.
    """
    cols = [F.col(f"`{c}`") for c in raw.columns]
    nulls = [c.isNull() for c in cols]
    hashed = raw.select(
        "n_aih",
        "source_file",
        F.xxhash64(*cols, *nulls).alias("hash"),
        F.xxhash64(F.lit("row"), *nulls, *reversed(cols)).alias("check"),
    )
    groups = hashed.groupBy("n_aih", "source_file", "hash", "check").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("n_aih", "source_file", "copies")


def admission_state_mismatch(raw: DataFrame) -> DataFrame:
    """Rows whose ``int_sigla_uf`` (trimmed, upper-cased) is null or differs from the file's state."""
    tagged = tag_files(raw.select("n_aih", "source_file", "int_sigla_uf"))
    same = F.upper(F.trim(F.col("int_sigla_uf"))).eqNullSafe(F.col("file_uf"))
    return tagged.where(~same | F.col("int_sigla_uf").isNull()).select(
        "n_aih", "source_file", "file_uf", "int_sigla_uf"
    )


def quarantine_reason(tagged: DataFrame):
    """The first failing check of a row tagged with its file's year and month, or null if it passes."""
    month_text = F.trim(F.col("MES_CMPT"))
    month = F.when(month_text.rlike("^[0-9]+$"), month_text.try_cast("long"))
    return (
        F.when(F.col("int_MUNCOD").isNull(), F.lit("no_municipality"))
        .when(~F.col("ANO_CMPT").eqNullSafe(F.col("file_ano")), F.lit("year_mismatch"))
        .when(month.isNull() | ~month.eqNullSafe(F.col("file_mes")), F.lit("month_mismatch"))
        .when(
            F.col("idade").isNotNull() & ((F.col("idade") < 0) | (F.col("idade") > 130)),
            F.lit("bad_age"),
        )
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); checks in order: municipality, year, month, age."""
    tagged = tag_files(raw)
    tagged = tagged.withColumn("reason", quarantine_reason(tagged))
    clean = tagged.where(F.col("reason").isNull()).select(*raw.columns)
    held = tagged.where(F.col("reason").isNotNull())
    return clean, held


def _series_keys(counts: DataFrame, rates: DataFrame, years) -> DataFrame:
    count_names = [BASE_SERIES] + [s for s, _ in COUNT_MEASURES]
    rate_names = [s for s, _ in RATE_MEASURES]
    parts = [
        counts.where(F.col("serie").isin(count_names)).select(
            F.lit("death_counts").alias("source_table"), "serie", "cod", "periodo"
        ),
        rates.where(F.col("serie").isin(rate_names)).select(
            F.lit("death_rates").alias("source_table"), "serie", "cod", "periodo"
        ),
    ]
    keys = union_all(parts)
    if years is not None:
        keys = keys.where(F.col("periodo").isin(list(years)))
    return keys


def death_series_key_problems(
    counts: DataFrame, rates: DataFrame, years=tuple(range(2010, 2021))
) -> DataFrame:
    """Keys of the twelve series that the wide join would null out, multiply or drop.

    'missing': in the base (counts 'total') but not in a side series; 'repeated': more than once in a
    series, base included; 'orphan': in a side series but not in the base. ``n_rows`` is the key's row
    count in that series (0 when missing).
    """
    n = _series_keys(counts, rates, years).groupBy("source_table", "serie", "cod", "periodo").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    is_base = (F.col("source_table") == "death_counts") & (F.col("serie") == BASE_SERIES)
    base = n.where(is_base).select("cod", "periodo")
    sides = [("death_counts", s) for s, _ in COUNT_MEASURES] + [("death_rates", s) for s, _ in RATE_MEASURES]
    expected = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("source_table"), F.lit(s).alias("serie")) for t, s in sides])
        ).alias("series"),
        "cod",
        "periodo",
    ).select("series.source_table", "series.serie", "cod", "periodo")
    keys4 = ["source_table", "serie", "cod", "periodo"]
    missing = expected.join(n, keys4, "left_anti").select(
        *keys4, F.lit("missing").alias("problem"), F.lit(0).cast("long").alias("n_rows")
    )
    orphan = n.where(~is_base).join(base, ["cod", "periodo"], "left_anti").select(
        *keys4, F.lit("orphan").alias("problem"), "n_rows"
    )
    repeated = n.where(F.col("n_rows") > 1).select(*keys4, F.lit("repeated").alias("problem"), "n_rows")
    return union_all([missing, orphan, repeated])


def accident_fleet_name_mismatch(accidents: DataFrame, fleet: DataFrame) -> DataFrame:
    """Municipality-years whose accident name matches no fleet name of the same code and year.

    One row per fleet name of that code and year. Names compare exactly (null equals null).
    """
    acc = (
        accidents.where(F.col("codigo_ibge").isNotNull() & F.col("ano").isNotNull())
        .select(F.col("codigo_ibge").alias("cod"), "ano", F.col("municipio").alias("municipio_acidentes"))
        .distinct()
    )
    flt = (
        fleet.where(F.col("codigo_ibge").isNotNull() & F.col("ano").isNotNull())
        .select(F.col("codigo_ibge").alias("f_cod"), F.col("ano").alias("f_ano"), F.col("municipio").alias("municipio_frota"))
        .distinct()
    )
    same_key = (F.col("cod") == F.col("f_cod")) & (F.col("ano") == F.col("f_ano"))
    exact = acc.join(flt, same_key & F.col("municipio_acidentes").eqNullSafe(F.col("municipio_frota")), "left_semi")
    unmatched = acc.join(
        exact.select(
            F.col("cod").alias("e_cod"), F.col("ano").alias("e_ano"), F.col("municipio_acidentes").alias("e_mun")
        ),
        (F.col("cod") == F.col("e_cod"))
        & (F.col("ano") == F.col("e_ano"))
        & F.col("municipio_acidentes").eqNullSafe(F.col("e_mun")),
        "left_anti",
    )
    return unmatched.join(flt, same_key, "inner").select(
        "cod", "ano", "municipio_acidentes", "municipio_frota"
    )
