"""The grid of monthly admission files.

Admission rows carry the name of the file they came in (``source_file``). A (state, year, month) file
is present when any row names it. These functions build the requested grid of files, select the rows of
requested files, list the requested files that are absent, and list files in a folder without reading
their content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.functions.files import (
    admission_file_name,
    file_month,
    file_name_of_path,
    file_state,
    file_year,
)
from roadhealth.operators.filters import in_list
from roadhealth.schemas import SOURCE_FILE


def _unique(values: Iterable, cast) -> list:
    return sorted(set(cast(v) for v in values))


def requested_file_names(
    states: Iterable[str], years: Iterable[int], months: Iterable[int]
) -> list[str]:
    """Expected file names of the requested grid; a file requested twice is listed once."""
    return [
        f"ETLSIH.ST_{uf}_{y}_{m}_t.csv"
        for uf in _unique(states, str)
        for y in _unique(years, int)
        for m in _unique(months, int)
    ]


def request_grid(
    spark: SparkSession, states: Iterable[str], years: Iterable[int], months: Iterable[int]
) -> DataFrame:
    """One row per requested (uf, ano, mes) with its expected ``file_name``.

    The grid's size is set by the parameters alone (at most 27 states x years x 12 months), never by
    the data.
    """
    def arr(values, dtype):
        return F.array(*[F.lit(v).cast(dtype) for v in values])

    grid = (
        spark.range(1)
        .select(F.explode(arr(_unique(states, str), "string")).alias("uf"))
        .select("uf", F.explode(arr(_unique(years, int), "long")).alias("ano"))
        .select("uf", "ano", F.explode(arr(_unique(months, int), "long")).alias("mes"))
    )
    return grid.withColumn("file_name", admission_file_name(F.col("uf"), F.col("ano"), F.col("mes")))


def tag_files(df: DataFrame, col: str = SOURCE_FILE) -> DataFrame:
    """Add ``file_uf``, ``file_ano`` and ``file_mes`` parsed from each row's file name."""
    c = F.col(col)
    return df.withColumns({"file_uf": file_state(c), "file_ano": file_year(c), "file_mes": file_month(c)})


def select_requested_files(
    df: DataFrame,
    states: Iterable[str],
    years: Iterable[int],
    months: Iterable[int],
    col: str = SOURCE_FILE,
) -> DataFrame:
    """Rows of the requested files only.

    The test is an ``IN`` list of exact file names, which Spark pushes into the Parquet scan, so files
    outside the request are skipped by row-group statistics where possible. The list is handed to Spark
    as one SQL expression: a national grid holds thousands of names.
    """
    return df.where(in_list(col, requested_file_names(states, years, months)))


def present_files(df: DataFrame, col: str = SOURCE_FILE) -> DataFrame:
    """Distinct file names named by any row (a narrow, map-side-combined aggregate)."""
    return df.select(F.col(col).alias("source_file")).where(F.col("source_file").isNotNull()).distinct()


def missing_months(
    df: DataFrame,
    states: Iterable[str],
    years: Iterable[int],
    months: Iterable[int],
    col: str = SOURCE_FILE,
) -> DataFrame:
    """Requested (uf, ano, mes, file_name) whose file no row names.

    Only presence matters: a present file is never listed, whatever its rows hold.
    """
    spark = df.sparkSession
    grid = request_grid(spark, states, years, months)
    names = requested_file_names(states, years, months)
    present = present_files(df.where(in_list(col, names)), col)
    # At most one row per requested file name: bounded by the parameters, so it is broadcast as is.
    return grid.join(F.broadcast(present), grid["file_name"] == present["source_file"], "left_anti")


def missing_files(
    listing: DataFrame, states: Iterable[str], years: Iterable[int], months: Iterable[int]
) -> DataFrame:
    """Requested (uf, ano, mes, file_name) that ``listing``, a ``file_listing``, does not hold.

    A file that holds a header but no rows is present.
    """
    names = requested_file_names(states, years, months)
    present = listing.where(in_list("file_name", names)).select("file_name").distinct()
    grid = request_grid(listing.sparkSession, states, years, months)
    return grid.join(F.broadcast(present), "file_name", "left_anti").select("uf", "ano", "mes", "file_name")


def file_listing(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Files under ``root`` (recursively) matching ``pattern``: ``path``, ``file_name``, ``modified``.

    Uses the binary-file source with only metadata columns selected, so file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modified"), "length")
    )
    return listing.withColumn("file_name", file_name_of_path(F.col("path")))
