"""One view of each municipality across all sources: its usual name and state, and its yearly figures.

Sources spell names differently, and each lacks some municipalities and years. These tables keep every key
that any source knows, so that reports built on them lose nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.functions.keys import float_code_to_key, to_text, whole_number
from roadhealth.schemas import BASE_SERIES

#: The panel's measures: counts are 0 where a source has no row, figures are null.
_COUNTS = ("TOTAL_INTERNACOES", "TOTAL_OBRAS")
_FIGURES = ("Populacao", "TOTAL_VEICULOS", "total_mortes", "total_feridos", "obitos_serie")


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _most_frequent(kind: str) -> Column:
    """The value of ``kind`` held by most rows; a tie goes to the first in code-point order."""
    own = F.col("kind") == kind
    return F.min_by(F.when(own, F.col("value")), F.when(own, F.struct(-F.col("n"), F.col("value"))))


def municipality_registry(
    admissions: DataFrame,
    fleet: DataFrame,
    accidents: DataFrame,
    works: DataFrame,
    death_counts: DataFrame,
    death_rates: DataFrame,
) -> DataFrame:
    """One row per municipality code of any source: ``cod_sih``, ``municipio``, ``UF`` and ``n_grafias``.

    The name is the one that most rows of all sources together give the code, the state likewise among the
    fleet, accident and works rows; ``n_grafias`` counts the code's different spellings. Spellings compare
    exactly, and copies of a row count each time. Rows are first counted per code and value inside the tasks,
    so a municipality with a large share of the admissions is no bottleneck.
    """
    code = float_code_to_key(F.col("codigo_ibge"))
    named = [admissions.select(to_text(F.col("int_MUNCOD")).alias("cod_sih"), F.col("int_MUNNOME").alias("name"))]
    named += [df.select(code.alias("cod_sih"), F.col("municipio").alias("name"), "UF") for df in (fleet, accidents, works)]
    named += [df.select(float_code_to_key(F.col("cod")).alias("cod_sih"), F.col("nome").alias("name")) for df in (death_counts, death_rates)]
    values = F.array(
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("value")),
        F.struct(F.lit("state").alias("kind"), F.col("UF").alias("value")),
    )
    counted = (
        _stack(named).where(F.col("cod_sih").isNotNull())
        .groupBy("cod_sih", "name", "UF").agg(F.count(F.lit(1)).alias("n"))
        .select("cod_sih", "n", F.inline(values))
        .groupBy("cod_sih", "kind", "value").agg(F.sum("n").alias("n"))
        .withColumn("kind", F.when(F.col("value").isNotNull(), F.col("kind")))
    )
    return counted.groupBy("cod_sih").agg(
        _most_frequent("name").alias("municipio"),
        _most_frequent("state").alias("UF"),
        F.count_if(F.col("kind") == "name").alias("n_grafias"),
    )


def municipality_year_panel(
    selected_admissions: DataFrame,
    fleet: DataFrame,
    accidents: DataFrame,
    works: DataFrame,
    death_counts: DataFrame,
    registry: DataFrame,
    years: tuple[int, int] = (2015, 2021),
) -> DataFrame:
    """One row per municipality and year that any source knows, with the measures of all of them.

    ``selected_admissions`` holds the land-transport admissions to count; ``registry`` gives names and states.
    Every source is reduced to its own measures per municipality and year, and one grouping puts them
    together: there is no join between sources that could lose or multiply a row. Admissions and works count
    repeated rows each time; the other figures are taken once, however often a row was delivered.
    """
    code = float_code_to_key(F.col("codigo_ibge"))

    def keyed(df: DataFrame, cod_sih: Column, year: str) -> DataFrame:
        rows = df.withColumns({"cod_sih": cod_sih, "ano": whole_number(F.col(year))})
        return rows.where(F.col("cod_sih").isNotNull() & F.col("ano").between(*years))

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cod_sih", "ano").agg(F.count(F.lit(1)).alias(name))

    deaths = keyed(death_counts.where(F.col("serie") == BASE_SERIES), float_code_to_key(F.col("cod")), "periodo")
    sources = [
        count(keyed(selected_admissions, to_text(F.col("int_MUNCOD")), "ANO_CMPT"), "TOTAL_INTERNACOES"),
        count(keyed(works, code, "ano_fim_obra"), "TOTAL_OBRAS"),
        keyed(fleet, code, "ano").select("cod_sih", "ano", "Populacao", "TOTAL_VEICULOS"),
        keyed(accidents, code, "ano").select("cod_sih", "ano", "total_mortes", "total_feridos"),
        deaths.select("cod_sih", "ano", F.col("valor").alias("obitos_serie")),
    ]
    panel = _stack(sources).groupBy("cod_sih", "ano").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in _COUNTS], *[F.max(c).alias(c) for c in _FIGURES]
    )
    names = registry.select("cod_sih", "municipio", "UF")
    return panel.join(names, "cod_sih", "left").select("cod_sih", "ano", "municipio", "UF", *_COUNTS, *_FIGURES)
