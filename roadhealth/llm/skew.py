"""Joins whose keys may each hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one in so many rows are joined apart; there are fewer of them than this.
_HOT_KEYS = 1_000


def join_hot_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) with ``table``, which has each key once and its ``n_rows`` in ``rows``.

    Keys that many rows share would meet in one task each. They are few, whatever the size of the data, so their
    part of ``table`` is broadcast and their rows stay where they are; only the other rows are shuffled. Both
    inputs are read more than once and should be written tables. ``n_rows`` is not in the result.
    """
    keys = list(keys)
    total = table.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    is_hot = F.col("n_rows") * _HOT_KEYS > total
    hot, rest = F.broadcast(table.filter(is_hot).drop("n_rows")), table.filter(~is_hot).drop("n_rows")
    others = rows.join(F.broadcast(table.filter(is_hot).select(keys)), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(rest, keys, how))
