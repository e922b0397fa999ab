"""Heuristic quality rules: one table of thresholds, compiled into one projection over the text's ratios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.text import split_words, text_or_empty

#: Frequent function words by language code.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "that", "is", "was", "for", "with"),
    "fr": ("de", "la", "le", "et", "les", "des", "que", "un", "une", "est"),
    "de": ("der", "die", "und", "das", "von", "zu", "den", "mit", "ist", "nicht"),
    "es": ("de", "la", "que", "el", "y", "los", "se", "del", "las", "por", "con", "no", "una"),
}

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an open side is None.

    The rule is only applied to documents of at least ``from_words`` words and, with ``listed_languages``, in a
    language that has a list of stop words: others hold none of them, however good their prose.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    listed_languages: bool = False


#: The measures are those of ``_measures``.
RULES = (
    Rule("enough_words", "n_words", low=10),
    Rule("repeated_windows", "repeat_percent", high=20),
    Rule("mean_word_length", "mean_word_chars", low=2, high=20),
    Rule("symbols_per_word", "symbols_per_word", high=0.3),
    Rule("repeated_lines", "repeated_line_share", high=0.5),
    Rule("stop_words", "stop_word_share", low=0.005, from_words=50, listed_languages=True),
)
#: The rules whose failure alone marks a document as broken rather than merely poor.
BASE_RULES = ("enough_words", "repeated_windows")


def _window_hashes(words: Column) -> Column:
    """A hash of every window of five consecutive words, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))


def _covered_by_repeats(hashes: Column) -> Column:
    """Number of words covered by windows that occur twice or more."""

    def positions(sorted_windows: Column) -> Column:
        repeated = F.filter(
            sorted_windows,
            lambda w, i: F.coalesce(w["hash"] == F.get(sorted_windows, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(sorted_windows, i + 1)["hash"], F.lit(False)),
        )
        return F.array_sort(F.transform(repeated, lambda w: w["start"]))

    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    # The one-element array binds the sorted windows to a variable, so that they are sorted once.
    starts = F.flatten(F.transform(F.array(windows), positions))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, start: F.struct(
            (acc["words"] + start + WINDOW - F.greatest(start, acc["end"])).alias("words"),
            (start + WINDOW).alias("end"),
        ),
        lambda acc: acc["words"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def _measures(documents: DataFrame, key: str, text: str, lang: str | None) -> DataFrame:
    body = text_or_empty(text)
    every_stop_word = sorted({word for words in STOP_WORDS.values() for word in words})
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.select(
            F.col(key),
            (F.lower(F.col(lang)) if lang else F.lit(None)).cast("string").alias("language"),
            split_words(F.col(text)).alias("words"),
            lines.alias("lines"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        )
        .withColumn("hashes", _window_hashes(F.col("words")))
        .select(
            key,
            F.coalesce(F.col("language").isin(*STOP_WORDS), F.lit(False)).alias("listed_language"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _covered_by_repeats(F.col("hashes")).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(*every_stop_word))).cast("long").alias("n_stop_words"),
        )
    )
    # A filter on the verdict must see finished counts: pushed below them, it would repeat their work for every
    # word. Filters are not moved below a row number.
    counted = counted.withColumn("_row", F.monotonically_increasing_id()).filter("_row >= 0")
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns(
        {
            "repeat_percent": 100 * F.col("n_repeat_words") / per_word,
            "mean_word_chars": F.col("word_chars") / per_word,
            "symbols_per_word": F.col("n_symbols") / per_word,
            "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "stop_word_share": F.col("n_stop_words") / per_word,
        }
    )


def _fails(rule: Rule) -> Column:
    measure, failed = F.col(rule.measure), F.lit(False)
    if rule.low is not None:
        failed = failed | (measure < rule.low)
    if rule.high is not None:
        failed = failed | (measure > rule.high)
    failed = failed & (F.col("n_words") >= rule.from_words)
    return failed & F.col("listed_language") if rule.listed_languages else failed


def quality_verdicts(
    documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text", lang: str | None = "lang"
) -> DataFrame:
    """Per document its counts, the names of the rules it fails and whether it is kept.

    One narrow scan: every measure is a native expression over the whole text and nothing is shuffled.
    A null text is an empty one (no words, so it fails ``enough_words``); repeated rows are judged each
    on its own; other columns of ``documents`` are ignored. ``lang`` names the column of language codes, or is None. ``base_failed`` tells whether one of
    ``BASE_RULES`` failed.
    """
    failed = F.filter(
        F.array(*[F.when(_fails(r), F.lit(r.name)) for r in rules]).cast("array<string>"), lambda r: r.isNotNull()
    )
    base = [_fails(r) for r in rules if r.name in BASE_RULES]
    base_failed = F.lit(False)
    for fails in base:
        base_failed = base_failed | fails
    return _measures(documents, key, text, lang).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.size(failed) == 0).alias("kept"), failed.alias("failed_rules"),
    )


def keep_good(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", lang: str | None = "lang"
) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    language = F.col(f"row.{lang}") if lang else F.lit(None)
    row = documents.select(F.struct("*").alias("row")).select("row", F.col(f"row.{text}").alias("text"), language.alias("lang"))
    return quality_verdicts(row, rules, key="row").filter("kept").select("row.*")
