"""Words of a text as native column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def split_words(text: Column) -> Column:
    """Array of the text's words; empty for a null text or one without words."""
    trimmed = F.btrim(text_or_empty(text), F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_CLASS + "+")
    )


def count_words(text: Column) -> Column:
    """Number of words of the text; 0 for null."""
    return F.size(split_words(text)).cast("long")
