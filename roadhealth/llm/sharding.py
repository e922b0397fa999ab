"""Shards whose files can be skipped by several metadata columns at once: rows follow a Hilbert curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.ordering import with_positions
from roadhealth.workspace import materialize


def _with_number(df: DataFrame, column: str, number: str) -> DataFrame:
    """``df`` with the column as a number of the same order; text counts by its rank among the distinct values."""
    if dict(df.dtypes)[column] != "string":
        return df.withColumn(number, F.col(column).cast("double"))
    values = df.select(F.col(column).alias("_value")).filter("_value is not null").distinct()
    ranks = materialize(with_positions(values, ["_value"], "_rank"), "ranks")
    ranked = df.join(ranks, F.col(column) == F.col("_value"), "left")
    return ranked.withColumn(number, F.col("_rank").cast("double")).drop("_value", "_rank")


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits``-bit coordinates.

    The coordinates are turned and mirrored from the coarsest bit down, then Gray-decoded and interleaved.
    """
    n = len(cells)
    steps = [(1 << b, i) for b in range(bits - 1, 0, -1) for i in range(n)]

    def turn(point: Column, step: Column) -> Column:
        q, axis = step["q"], step["axis"]
        own, first = F.get(point, axis), F.get(point, F.lit(0))
        is_set = own.bitwiseAND(q) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(q - 1)
        flip_first = F.when(is_set, q - 1).otherwise(swap)
        flip_own = F.when(is_set | (axis == 0), F.lit(0)).otherwise(swap)
        return F.transform(
            point,
            lambda x, i: x.bitwiseXOR(F.when(i == 0, flip_first).when(i == axis, flip_own).otherwise(F.lit(0))),
        )

    plan = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("axis")) for q, i in steps])
    turned = F.aggregate(plan, F.array(*[c.cast("int") for c in cells]), turn) if steps else F.array(*cells)

    # Gray code across the interleaved bits: each output bit is the parity of all bits before and at it.
    places = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, -1, -1) for i in range(n)])

    def decode(point: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("parity")),
            lambda acc, p: _append_bit(acc, F.call_function("shiftright", F.get(point, p["axis"]), p["bit"]).bitwiseAND(F.lit(1))),
            lambda acc: acc["index"],
        )

    return F.get(F.transform(F.array(turned), decode), F.lit(0))


def _append_bit(acc: Column, bit: Column) -> Column:
    parity = acc["parity"].bitwiseXOR(bit)
    return F.struct((acc["index"] * 2 + parity).alias("index"), parity.alias("parity"))


def hilbert_shards(
    rows: DataFrame, dimensions: Sequence[str], tie_breakers: Sequence[str], shards: int = 16, bits: int = 5
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Each dimension is cut into ``2 ** bits`` cells holding about equal numbers of rows, rows are sorted by
    their cells' place on the Hilbert curve and the order is cut into runs whose row counts differ by one
    at most. Rows of one cell follow ``tie_breakers``, which should end with a unique column. Nulls form
    the lowest cell of their dimension. With fewer rows than shards, some shards stay empty.
    """
    rows = materialize(rows, "shard_rows")  # read twice: for the cell bounds and for the order
    names = [f"_d{i}" for i in range(len(dimensions))]
    numbered, numbers = rows, [f"_n{i}" for i in range(len(dimensions))]
    for dimension, number in zip(dimensions, numbers, strict=True):
        numbered = _with_number(numbered, dimension, number)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = numbered.agg(*[F.percentile_approx(m, shares, 10_000).alias(n) for m, n in zip(numbers, names, strict=True)]).first()

    def cell(name: str, number: Column) -> Column:
        inner = sorted(set(bounds[name] or ()))
        return F.size(F.filter(F.lit(inner).cast("array<double>"), lambda b: b <= F.coalesce(number, F.lit(float("-inf")))))

    cells = [cell(n, F.col(m)).alias(n) for m, n in zip(numbers, names, strict=True)]
    celled = numbered.select(*rows.columns, *cells)
    # At most 2 ** (bits * dimensions) distinct cells, so the curve is computed once for each, not per row.
    curve = celled.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).select(*names, hilbert_index([F.col(n) for n in names], bits).alias("_curve"))
    placed = with_positions(celled.join(F.broadcast(curve), names).drop(*names), ["_curve", *tie_breakers], "_position")
    total = F.lit(rows.count())

    def div(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b)

    shard = div(F.col("_position") * shards, total)
    first = div(F.col("shard") * total + (shards - 1), F.lit(shards))
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_position") - first)
        .drop("_position", "_curve")
    )


def write_shards(documents: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write the documents as one folder per shard, each in slot order; Parquet's column ranges then prune files."""
    (
        documents.join(placed.select(key, "shard", "slot"), key)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
