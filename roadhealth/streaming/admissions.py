"""Admission files read as a stream, in landing order.

Raw admission files land in a folder, months or years late at times. A file stream over that folder
picks up every new file exactly once, whatever month it belongs to; no row is ever dropped for
lateness (there is no watermark). Progress lives in the checkpoint folder, so a stopped load restarts
where it left off without losing or repeating a file.

* ``stream_load_admissions`` appends the land-transport admissions of each new file to the silver table
  partitioned by the file's state. The Parquet file sink commits each micro-batch in its own metadata
  log, and readers of the table see committed batches only, so a batch retried after a failure is
  written once.
  A table and its checkpoint folder belong together: the log knows batches by the checkpoint's numbers, so
  a new checkpoint needs a new table. Batch loads, which replace whole states, keep a table of their own.
* ``incremental_load_admissions`` is the same load run as a batch job: it processes the files that
  landed since the last run and stops.
* ``stream_yearly_counts`` keeps the admission counts per municipality and year current; a late file
  updates the count of its own year. The running counts are the stream's state (bounded by the number
  of municipality-years), and every micro-batch publishes the full count table.

``stream_load_admissions`` and ``stream_yearly_counts`` read files in the columns of the raw admission
table (``roadhealth.schemas.RAW_ADMISSIONS``), such as Parquet extracts. Raw monthly CSV files, whose
headers may order and spell their columns differently, are loaded by ``stream_load_admission_csv``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadhealth.config import NATIONWIDE, JobConfig
from roadhealth.functions.files import file_name_of_path, file_state
from roadhealth.plans.analytics import admissions_per_municipality_year
from roadhealth.plans.loaders import land_transport_rows, select_admissions
from roadhealth.schemas import ADMISSION_COLUMN_NAMES, RAW_ADMISSIONS, SILVER_ADMISSIONS, SOURCE_FILE
from roadhealth.sources.csv import read_admission_csv_files


# The fixed schema of Spark's binary-file source; file contents are not read.
_BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def admission_file_stream(
    spark: SparkSession,
    landing: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw admission rows of the files under ``landing`` (a folder or glob), oldest files first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(RAW_ADMISSIONS)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
    )
    if file_format == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def stream_load_admissions(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint_path: str,
    cfg: JobConfig = NATIONWIDE,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending land-transport admissions of newly landed files to the silver table."""
    rows = select_admissions(
        admission_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger), cfg
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("compression", "snappy")
        .partitionBy("uf")
    )
    return _trigger(writer, available_now, interval).start(silver_path)


def incremental_load_admissions(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint_path: str,
    cfg: JobConfig = NATIONWIDE,
) -> None:
    """Load every file that landed since the previous run, then return."""
    query = stream_load_admissions(
        spark, landing, silver_path, checkpoint_path, cfg, available_now=True
    )
    query.awaitTermination()


def stream_yearly_counts(
    spark: SparkSession,
    landing: str,
    counts_path: str,
    checkpoint_path: str,
    cfg: JobConfig = NATIONWIDE,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining admission counts per (cod_sih, ano, int_MUNNOME) as files land.

    Each micro-batch writes the complete running counts as a new version under ``counts_path`` and then
    publishes it, so ``read_yearly_counts`` always finds a whole table. Earlier versions stay.
    """
    rows = land_transport_rows(
        admission_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger), cfg
    )
    counts = admissions_per_municipality_year(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = time.time_ns()
        batch.write.option("compression", "snappy").parquet(f"{counts_path}/versions/{version}")
        published = batch.sparkSession.range(version, version + 1, 1, 1).toDF("version")
        published.write.mode("append").parquet(f"{counts_path}/published")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def read_yearly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest counts published by ``stream_yearly_counts``."""
    latest = spark.read.schema("version long").parquet(f"{counts_path}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{counts_path}/versions/{latest}")


def stream_load_admission_csv(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint_path: str,
    cfg: JobConfig = NATIONWIDE,
    sep: str = ",",
    encoding: str = "UTF-8",
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading raw monthly admission CSV files as they land under ``landing``.

    A CSV stream would bind every file's columns by position, so this stream only discovers new files
    (the binary-file source, reading paths and not contents) and each micro-batch reads its files with
    ``read_admission_csv_files``, which binds columns by each file's own header. The selected rows go
    to the silver table partitioned by ``uf`` and by ``load_file``, the name of their file. A file read
    again, after a failure or from a new checkpoint, overwrites its own partition, so no row is lost or
    written twice; a file that lands again in another folder replaces its earlier rows.
    ``read_streamed_admissions`` reads the table without the file column.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE)
        .option("pathGlobFilter", "ETLSIH.ST_*_t.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(landing).select("path", "modificationTime")

    def load(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(file_name_of_path(F.col("path"))).agg(F.max_by("path", "modificationTime").alias("path"))
        rows = land_transport_rows(read_admission_csv_files(spark, latest.select("path"), sep, encoding), cfg)
        source = F.col(SOURCE_FILE)
        (
            rows.select(*ADMISSION_COLUMN_NAMES, file_state(source).alias("uf"), source.alias("load_file"))
            .hint("rebalance", "load_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("uf", "load_file")
            .parquet(silver_path)
        )

    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load)
    return _trigger(writer, available_now, interval).start()


def read_streamed_admissions(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table written by ``stream_load_admission_csv``: the 35 columns and ``uf``."""
    return spark.read.parquet(silver_path).select(*[f.name for f in SILVER_ADMISSIONS.fields])
