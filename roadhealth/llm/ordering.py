"""Global row positions without passing the rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.workspace import materialize

#: Bits that ``monotonically_increasing_id`` keeps for the place inside a partition.
_PLACE_BITS = 33


def with_positions(df: DataFrame, order: Sequence[str | Column], position: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in the global order.

    Rows are range-partitioned and sorted, so tasks get equal shares; only one row count per partition is
    gathered to turn local places into global ones. End ``order`` with a unique column: then a value
    that many rows share is spread over several tasks, and reruns agree.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(sorted_rows.withColumn("_place", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_place", _PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn(position, F.col("_offset") + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1))
        .drop("_part", "_place", "_offset")
    )
