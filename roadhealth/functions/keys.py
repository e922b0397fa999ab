"""Municipality and year keys.

Hospital data identifies a municipality by the first six digits of its 7-digit IBGE code (the
seventh is a check digit), written as text. The other sources carry the 7-digit code as an integer,
and the works portfolio carries it, and its completion year, as floating-point numbers. These
functions bring every form to the same text keys, so that ``3304557``, ``3304557.0`` and
``'3304557.0'`` all give ``'330455'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_text(col: Column) -> Column:
    """A code, month or year as text, without padding."""
    return col.cast("string")


def whole_number(col: Column) -> Column:
    """An integer, float or numeric text as a whole number (fractions truncated); null if not numeric."""
    return col.try_cast("double").try_cast("long")


def drop_check_digit(col: Column) -> Column:
    """The text form of an integer code without its last character: 3304557 gives '330455'.

    The check digit is not validated.
    """
    text = col.cast("string")
    return F.substr(text, F.lit(1), F.length(text) - 1)


def float_code_to_key(col: Column) -> Column:
    """A 7-digit code in any numeric form to its 6-digit text key: 3304557.0 gives '330455'."""
    return drop_check_digit(whole_number(col))


def float_year_to_text(col: Column) -> Column:
    """A year in any numeric form as whole-number text: 2019.0 gives '2019'; null stays null."""
    return whole_number(col).cast("string")
