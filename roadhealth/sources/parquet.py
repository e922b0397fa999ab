"""The Parquet silver layer."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadhealth.operators.sets import union_all

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def is_missing_path(error: Exception) -> bool:
    """Whether Spark failed because there is nothing at the path, and not because it could not read it."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A silver table; with ``schema`` an absent table reads as no rows; any other read error is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _common_type(types: Sequence[T.DataType]) -> T.DataType:
    if all(t == types[0] for t in types):
        return types[0]
    if all(isinstance(t, _INTEGRAL) for t in types):
        return T.LongType()
    if all(isinstance(t, _NUMERIC) for t in types):
        return T.DoubleType()
    return T.StringType()


def parquet_union_scan(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read Parquet datasets whose schemas differ and align them by column name.

    Each path is read with its own schema. A column whose type differs between datasets is widened to a
    common type (long for integers, double for mixed numbers, text otherwise); a column absent from a
    dataset is null there. Columns keep the order of first appearance.
    """
    frames = [spark.read.parquet(p) for p in paths]
    if not frames:
        raise ValueError("parquet_union_scan needs at least one path")
    types: dict[str, list[T.DataType]] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, []).append(field.dataType)
    target = {name: _common_type(ts) for name, ts in types.items()}
    aligned = [
        f.select(*[F.col(f"`{c}`").cast(target[c]).alias(c) for c in f.columns]) for f in frames
    ]
    out = union_all(aligned)
    return out.select(*[F.col(f"`{c}`") for c in types])


def parquet_sink(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write a silver table as Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def _observed_values(observed: Observation, df: DataFrame, col: str) -> set[str]:
    """Partition values seen by the write; recomputed when the metrics are unavailable.

    The metrics come with the write itself; Spark does not report them for some in-memory inputs, whose
    values are then read again (cheaply, since such inputs are small).
    """
    try:
        return set(observed.get.get("written") or [])
    except Exception:
        return {r[0] for r in df.select(col).distinct().collect() if r[0] is not None}


def partitioned_sink(
    df: DataFrame,
    path: str,
    partition_col: str,
    replace: Iterable[str] | None = None,
    rebalance: bool = True,
    compression: str = "snappy",
) -> set[str]:
    """Write ``df`` partitioned by ``partition_col``, replacing each written partition whole.

    Partitions the frame has no rows for are left as they were, except those listed in ``replace``,
    which end up empty: a requested state that produced no rows must not keep old rows. With
    ``rebalance`` the rows are first clustered by partition value through Spark's rebalance hint:
    adaptive execution then splits a large partition value over several writer tasks and merges small
    ones, so that no task writes a small file into every partition, without an extra pass over the
    input. Returns the partition values that received rows.
    """
    observed = Observation(f"partitioned_sink_{uuid.uuid4().hex}")
    out = df.observe(observed, F.collect_set(F.col(partition_col)).alias("written"))
    if rebalance:
        out = out.hint("rebalance", partition_col)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(partition_col)
        .parquet(path)
    )
    written = _observed_values(observed, df, partition_col)
    if replace is not None:
        spark = df.sparkSession
        empty_schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
        for value in sorted(set(replace) - written):
            (
                spark.createDataFrame([], empty_schema)
                .write.mode("overwrite")
                .option("compression", compression)
                .parquet(f"{path.rstrip('/')}/{partition_col}={value}")
            )
    return written
