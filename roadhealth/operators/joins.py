"""Joins.

Every join here pairs a large fact table (admissions) or a dimension-sized table with a small
dimension: fleet, accident and death-series tables hold one row per municipality and year, so they
grow with the number of municipalities and not with the admission volume. Such a side is broadcast,
which avoids shuffling the fact table and makes a hot municipality harmless, but only after its row
count has been checked against a bound. A side over the bound is joined with a shuffle, and adaptive
query execution then splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A generous row width for the narrow dimension projections that get broadcast.
_MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def _row_bytes(schema: T.StructType) -> int:
    size = 8
    for f in schema.fields:
        dt = f.dataType
        size += 32 if isinstance(dt, (T.StringType, T.BinaryType)) else 8
    return size


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows (and a bounded byte size), else ``df``."""
    return broadcast_if(df, fits_broadcast(df, max_rows))


def widen_series(
    base: DataFrame,
    sides: Sequence[tuple[str, DataFrame]],
    keys: Sequence[str],
    value: str = "valor",
    broadcast_sides: bool = False,
) -> DataFrame:
    """Add one column per side series by left joins on ``keys``.

    The base decides which rows exist: a key absent from a side gives null; a key present k times in a
    side repeats the row k times; keys found only in a side give nothing. This is a fold of left joins
    and not a pivot, which would collapse repeated keys. With ``broadcast_sides`` (set after a size check
    on the tables the sides come from) no side is shuffled; otherwise each left join shuffles only its
    side, because the result stays partitioned by ``keys``.
    """
    out = base
    for name, side in sides:
        s = side.select(*keys, F.col(value).alias(name))
        out = out.join(broadcast_if(s, broadcast_sides), on=list(keys), how="left")
    return out


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (and a bounded byte size)."""
    limit = min(max_rows, _MAX_BROADCAST_BYTES // _row_bytes(df.schema))
    return df.count() <= limit


def broadcast_if(df: DataFrame, ok: bool) -> DataFrame:
    """``broadcast(df)`` when a size check on it (or on a table it was derived from) passed."""
    return F.broadcast(df) if ok else df
