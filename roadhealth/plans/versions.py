"""Corrected admissions: the latest version of every admission number.

A corrected admission reappears with the same number in a later month's file. Its version is the row
from the file with the latest (file year, file month), then the latest landing time, then the greatest
file name. The silver table of latest versions is kept by upserts: each batch of files is reduced to
one version per number, merged with the stored versions of the same numbers, and the greater version
wins, so a newer file replaces an older one and an older file never replaces a newer one, whatever the
order in which batches arrive. The table also keeps, per number, the distinct files holding it, so
re-applying a batch changes nothing.

The table is partitioned by ``aih_group``, the admission number without its last nine digits (state
and year of the number), and an upsert rewrites only the groups that its batch touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadhealth.functions.files import file_month, file_year
from roadhealth.operators.filters import in_list
from roadhealth.sources.parquet import is_missing_path, parquet_scan
from roadhealth.workspace import materialize

PAYLOAD = ("ANO_CMPT", "MES_CMPT", "int_MUNCOD", "val_tot", "def_cobranca")

VERSIONS = T.StructType(
    [
        T.StructField("n_aih", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("ANO_CMPT", T.LongType()),
        T.StructField("MES_CMPT", T.StringType()),
        T.StructField("int_MUNCOD", T.LongType()),
        T.StructField("val_tot", T.DoubleType()),
        T.StructField("def_cobranca", T.StringType()),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("aih_group", T.LongType()),
    ]
)

OUTPUT = ("n_aih", "source_file", "file_mtime") + PAYLOAD + ("n_versions",)


def _version_order():
    """File year, file month, landing time, file name, then the payload: greater is newer.

    The payload only decides between differing rows of one file for one number, deterministically.
    """
    name = F.col("source_file")
    return F.struct(file_year(name), file_month(name), F.col("file_mtime"), name, *PAYLOAD)


def _pick(rows: DataFrame, files) -> DataFrame:
    record = F.struct("source_file", "file_mtime", *PAYLOAD)
    picked = rows.groupBy("n_aih").agg(
        F.max_by(record, _version_order()).alias("v"), F.array_sort(files).alias("files")
    )
    return picked.select(
        "n_aih",
        "v.source_file",
        "v.file_mtime",
        *[f"v.{c}" for c in PAYLOAD],
        "files",
        F.floor(F.col("n_aih") / F.lit(1_000_000_000)).cast("long").alias("aih_group"),
    )


def batch_versions(raw: DataFrame) -> DataFrame:
    """The latest version of each non-null admission number within one batch of raw rows.

    One aggregation per number, partially computed inside each task: the newest record so far and the
    set of files holding the number (bounded by the number of files).
    """
    rows = raw.where(F.col("n_aih").isNotNull()).select("n_aih", "source_file", "file_mtime", *PAYLOAD)
    return _pick(rows, F.collect_set("source_file"))


def _merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming versions of the same numbers: the newer wins and the file sets are united."""
    rows = stored.unionByName(incoming).drop("aih_group")
    return _pick(rows, F.array_distinct(F.flatten(F.collect_list("files"))))


def upsert_latest_versions(raw_batch: DataFrame, silver_path: str) -> None:
    """Merge one batch of raw admission rows into the latest-version table at ``silver_path``.

    Only the ``aih_group`` partitions that the batch touches are read and rewritten; the touched groups
    come from a scan of the admission number alone (their count is bounded by states times years). When
    the table already exists, the merged rows are written to a staging table in the shared checkpoint
    folder first, so that the final write does not read the partitions it replaces. The final write is
    clustered by group with Spark's rebalance hint, so adaptive execution writes a large group with
    several tasks and small groups with few.
    """
    spark = raw_batch.sparkSession
    group = F.floor(F.col("n_aih") / F.lit(1_000_000_000)).cast("long")
    touched = raw_batch.where(F.col("n_aih").isNotNull()).select(group.alias("g")).distinct()
    groups = [r["g"] for r in touched.collect()]
    if not groups:
        return
    incoming = batch_versions(raw_batch)
    try:
        stored = spark.read.schema(VERSIONS).parquet(silver_path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        stored = None
    if stored is None:
        # A new table: nothing to merge with and nothing being replaced.
        merged = incoming
    else:
        existing = stored.where(in_list("aih_group", groups))
        merged = materialize(_merge(existing, incoming), "versions-merge")
    (
        merged.hint("rebalance", "aih_group")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("aih_group")
        .parquet(silver_path)
    )


def read_latest_versions(spark: SparkSession, silver_path: str) -> DataFrame:
    """The latest-version table: one row per admission number with ``n_versions``."""
    table = parquet_scan(spark, silver_path, VERSIONS)
    return table.select(
        "n_aih", "source_file", "file_mtime", *PAYLOAD, F.size("files").cast("long").alias("n_versions")
    )
