"""Arithmetic with explicit rules for nulls and zero divisors.

Spark raises on division by zero when ANSI mode is on, and ``try_divide`` turns every zero divisor into
null. The reports instead follow floating-point division: a non-zero number over zero is an infinity
of its sign, and 0/0 (which would be NaN) is null, so that no NaN ever reaches a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; x/0 is +-Infinity by the sign of x; 0/0 and nulls are null."""
    n = numerator.cast("double")
    d = denominator.cast("double")
    null = F.lit(None).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), null)
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(null)
    )


def percent_ratio(numerator: Column, denominator: Column) -> Column:
    """(numerator / denominator) * 100, unrounded, with the zero rules of ``safe_ratio``."""
    return safe_ratio(numerator, denominator) * F.lit(100.0)


def add_measures(a: Column, b: Column) -> Column:
    """a + b; null when either side is null."""
    return a + b
