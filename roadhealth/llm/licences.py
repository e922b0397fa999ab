"""Licence texts found by the digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.llm.text import text_or_empty

#: Notices that stand in for a licence text, by SPDX name; the texts themselves are the files in ``licence_texts``.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Titles that often precede texts which have none of their own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD License"),
    "Zlib": ("zlib License", "The zlib License"),
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Spellings that licence texts use interchangeably, as pattern and common form, applied to lower-case text.
EQUIVALENTS = (
    (r"\blicen[cs]e(d|s)?\b", "license$1"),
    (r"\bversion\s+|\bv\.?\s*(?=\d)", "version "),
    (r"\band/or\b|&", "and"),
    (r"https?://", ""),
    (r"\bcopyright\s+owner", "copyright holder"),
    (r"\bneither\s+the\s+names?\s+of\s[^;]{1,200}?\snor\s+the\s+names\s+of\s+(?:its|their|the|any)\s+contributors\b", "neither name"),
)
#: Statements that belong to a licence's own text, removed wherever its lines are broken.
_OWN_STATEMENT = (
    r"(?i)\bcopyright\s+(?:\(c\)|©)\s+(?:[\d,\s-]+free\s+software\s+foundation,\s+inc\b|<?\s*(?:year|yyyy|19yy)\s*>?\s+<?(?:name\s+of\s+author|your\s+name)\b)"
    r"|\ball\s+rights\s+reserved\b"
)
#: Lines that state a copyright: with a sign, a year or a holder's name. A licence's own sentences may be broken
#: before "copyright notice" or "copyright holder", and those lines stay.
_COPYRIGHT_LINE = (
    r"(?m)^[^\S\n]*(?:(?i:copyright)[^\S\n]*(?:(?i:\(c\)|by\b)|[©:<\[{\d]"
    r"|(?!(?i:notice|holder|owner|law|licen[cs]e|treat|interest|permission|disclaimer|statement|and\b|or\b|on\b|in\b))\p{Lu})"
    r"|©|(?i:\(c\))[^\S\n]*(?i:copyright\b|[\d<\[{]))[^\n]*$"
)


def canonical(text: Column) -> Column:
    """The text without copyright statements, case, punctuation and spelling variants; line ends are kept."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, _OWN_STATEMENT, ""), _COPYRIGHT_LINE, ""))
    for pattern, common in EQUIVALENTS:
        plain = F.regexp_replace(plain, pattern, common)
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def _joined(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"\s+", " "))


def full_texts() -> Iterator[tuple[str, str]]:
    """Whole licence texts by SPDX name, in the forms in which they are passed on.

    These are with and without a title, numbers before the conditions, and what follows the end of the terms.
    Another wording of a text is a file of the same name with ``~2`` added.
    """
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence, text = re.sub(r"(~\d+)?\.txt$", "", file.name), file.read_text("utf-8")
        terms, end, _ = text.partition(_END_OF_TERMS)
        for body in dict.fromkeys([text, re.sub(r"(?m)^\s*\d+\.\s", "", text), terms, terms + end]):
            for title in ("", *TITLES.get(licence, ())):
                yield licence, f"{title}\n\n{body}"


def known_digests(spark: SparkSession, licences: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """``(digest, licence)`` of the catalogue, one row per canonical text; by default all full texts and notices."""
    texts = spark.createDataFrame([*full_texts(), *NOTICES] if licences is None else list(licences), "licence string, text string")
    return texts.select(F.sha2(_joined(canonical(F.col("text"))), 256).alias("digest"), "licence").dropDuplicates(["digest"])


def find_licences(documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the licence that its whole text is, if any, and those that its paragraphs and lines are.

    Whole texts, paragraphs (between blank lines) and lines are brought to canonical form and looked up by
    digest, so a match covers its unit entirely and wording that merely mentions a licence is not one.
    ``known`` is a catalogue of licences, small enough to send to every task. Returns ``key``, ``licence`` (null
    when the text is more than a licence) and ``licences`` (sorted, empty when there is none). Null texts
    match nothing; rows may repeat a key.
    """
    rows = documents.select(F.col(key).alias("_key"), canonical(text_or_empty(text)).alias("plain"))
    parts = F.concat(F.split("plain", r"\n\s*\n"), F.split("plain", "\n"))
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _joined(F.col("plain")).alias("text"))),
        F.transform(parts, lambda part: F.struct(F.lit(False).alias("whole"), _joined(part).alias("text"))),
    )
    matches = (
        rows.select("_key", F.explode(units).alias("unit"))
        .select("_key", "unit.whole", F.sha2("unit.text", 256).alias("digest"))
        .join(F.broadcast(known), "digest")
        .groupBy("_key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
    return documents.select(F.col(key)).join(matches, F.col(key) == F.col("_key"), "left").select(
        key, "licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences")
    )
