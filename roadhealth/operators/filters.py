"""Projections, renames and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadhealth.functions.diagnosis import land_transport
from roadhealth.functions.keys import whole_number


def _resolve(df: DataFrame, names: Iterable[str]) -> dict[str, str]:
    """Map each wanted name to the frame's own spelling, comparing case-insensitively."""
    by_lower: dict[str, str] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    return {n: by_lower[n.lower()] for n in names if n.lower() in by_lower}


def _sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def in_list(col: str, values: Iterable[object]) -> Column:
    """``col IN (values)`` built as one SQL expression (one call to the JVM however long the list).

    Spark pushes the predicate into Parquet scans like any ``isin``.
    """
    values = list(values)
    if not values:
        return F.lit(False)
    return F.expr(f"`{col}` IN ({', '.join(_sql_literal(v) for v in values)})")


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail with a clear message when any of ``names`` is missing (case-insensitive)."""
    names = list(names)
    found = _resolve(df, names)
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(
            f"{what} lacks required column(s) {missing}; it has {df.columns}"
        )


def select_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> DataFrame:
    """Keep ``names`` in that order, matching case-insensitively and spelling them as given."""
    require_columns(df, names, what)
    found = _resolve(df, names)
    return df.select(*[F.col(f"`{found[n]}`").alias(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (position kept); names match case-insensitively."""
    found = _resolve(df, mapping)
    return df.withColumnsRenamed({found[k]: v for k, v in mapping.items() if k in found})


def parse_codes(codes: Iterable[object]) -> list[int]:
    """Municipality codes given as integers, floats or decimal text, as integers.

    A value that is not a whole number cannot equal any code and is rejected.
    """
    out: list[int] = []
    for c in codes:
        try:
            d = Decimal(str(c).strip())
        except InvalidOperation as exc:
            raise ValueError(f"not a municipality code: {c!r}") from exc
        if d != d.to_integral_value():
            raise ValueError(f"not a whole-number municipality code: {c!r}")
        out.append(int(d))
    return sorted(set(out))


def filter_municipalities(df: DataFrame, col: str, codes: Iterable[object] | None) -> DataFrame:
    """Rows whose code is numerically equal to a listed code; null codes never pass.

    On an integer or floating-point column the test is a plain ``IN`` that Spark pushes into the
    Parquet scan; on a text column the value is read as a number first. ``codes=None`` keeps every row
    with a code.
    """
    if codes is None:
        return df.where(F.col(col).isNotNull())
    wanted = parse_codes(codes)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        cond = in_list(col, wanted)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = in_list(col, [float(c) for c in wanted])
    else:
        cond = whole_number(F.col(col)).isin(wanted) & (
            F.col(col).try_cast("double") == whole_number(F.col(col)).cast("double")
        )
    return df.where(cond)


def filter_years(df: DataFrame, col: str, years: Iterable[int] | None) -> DataFrame:
    """Rows whose year is in the inclusion list; null years never pass."""
    if years is None:
        return df.where(F.col(col).isNotNull())
    return df.where(in_list(col, sorted(set(int(y) for y in years))))


def filter_diagnosis(
    df: DataFrame, col: str = "DIAGSEC1", prefix: str = "V", excluded_prefix: str = "V9"
) -> DataFrame:
    """Land-transport admissions: the code starts with ``prefix`` but not ``excluded_prefix``."""
    return df.where(land_transport(F.col(col), prefix, excluded_prefix))
