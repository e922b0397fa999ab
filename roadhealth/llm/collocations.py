"""Phrases whose words stand together more often than their own counts explain.

Texts are indexed in shards: the places of a shard are kept in the order of the words that follow them, so a
phrase is an interval of places, and the words before an interval are its extensions to the left. One step
extends all intervals at once, which enumerates every phrase up to the wanted length with its count. Counts are
summed across shards. A phrase can only be frequent if both phrases that it extends are, so each length is
enumerated around the frequent phrases of the length before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.ordering import with_positions
from roadhealth.llm.sieve import Sieve, build_sieve, joint_hash, word_hashes
from roadhealth.llm.text import text_or_empty
from roadhealth.llm.words import Words, alphabet, cut_words
from roadhealth.workspace import materialize

#: Words end at blanks and tabs, phrases also at punctuation and line ends.
ALPHABET = alphabet(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Words of one language indexed together, which bounds the memory of a task.
SHARD_WORDS = 4_000_000
_ROWS_PER_BATCH = 50_000


class PhraseIndex:
    """The words of a shard as numbers, 0 where phrases end, and the intervals of equal phrases."""

    def __init__(self, parts: list[Words]):
        words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        self.words = words.dictionary
        codes = words.indices.to_numpy().astype(np.int32) + 1
        ends = np.concatenate([np.append(p.phrases[1:] != p.phrases[:-1], True) for p in parts if len(p.words)])
        at = np.arange(len(codes)) + np.concatenate([[0], np.cumsum(ends)[:-1]]) + 1
        self.sequence = np.zeros(len(codes) + int(ends.sum()) + 1, dtype=np.int32)
        self.sequence[at] = codes

    def holds(self, sieve: Sieve, lang: str, length: int) -> np.ndarray:
        """Per place, whether the phrase of ``length`` words that starts there passes the filter."""
        hashes = np.concatenate([[0], word_hashes(self.words)])[self.sequence]
        n = len(self.sequence) - length + 1
        within = np.ones(n, dtype=bool)
        for i in range(length):
            within &= self.sequence[i : i + n] > 0
        own = word_hashes(pa.array([lang.encode()]))
        found = np.zeros(len(self.sequence), dtype=bool)
        found[:n] = within & sieve.passes(joint_hash([own, *[hashes[i : i + n] for i in range(length)]]))
        return found

    def extend_left(self, places: np.ndarray, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All intervals extended by the word before each place: the new places in order, and their intervals."""
        before = self.sequence[places - 1]
        alive = before > 0
        places, intervals, before = places[alive] - 1, intervals[alive], before[alive]
        order = np.argsort(before, kind="stable")  # equal words keep the order of what follows them
        places, intervals, before = places[order], intervals[order], before[order]
        new = np.ones(len(places), dtype=bool)
        new[1:] = (before[1:] != before[:-1]) | (intervals[1:] != intervals[:-1])
        return places, np.cumsum(new)

    def phrases(self, places: np.ndarray, intervals: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The phrase of every interval and the number of its places."""
        starts = np.flatnonzero(np.diff(intervals, prepend=0))
        firsts = places[starts]
        texts = [self.words.take(pa.array(self.sequence[firsts + i] - 1)) for i in range(length)]
        phrase = pc.binary_join_element_wise(*texts, b" ") if length > 1 else texts[0]
        return phrase, np.diff(np.append(starts, len(places)))


def _count_shard(parts: list[Words], lang: str, known: Sieve | None, length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Without ``known`` the phrases of up to ``length`` words, else those of ``length`` around the known shorter ones."""
    index = PhraseIndex(parts)
    places = np.arange(1, len(index.sequence))
    if known is not None:
        found = index.holds(known, lang, length - 1)
        places = np.flatnonzero(found[:-1] & found[1:]) + length
    intervals = np.zeros(len(places), dtype=np.int64)
    for size in range(1, length + 1):
        places, intervals = index.extend_left(places, intervals)
        if len(places) and (known is None or size == length):
            yield index.phrases(places, intervals, size)
    if known is None:  # the number of words, as the count of the empty phrase
        yield pa.array([b""]), np.array([sum(len(p.words) for p in parts)])


def _counts(texts: DataFrame, length: int, min_count: int, known: Sieve | None = None) -> DataFrame:
    """``(lang, phrase, count)`` of the phrases found at least ``min_count`` times in all shards together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[Words]] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            for phrases, counts in _count_shard(waiting.pop(lang), lang, known, length):
                for at in range(0, len(phrases), _ROWS_PER_BATCH):
                    own = phrases[at : at + _ROWS_PER_BATCH].cast(pa.string())
                    found = pa.array(counts[at : at + _ROWS_PER_BATCH].astype(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(own)), own, found], ["lang", "phrase", "count"])

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for words in cut_words(batch["text"].filter(pc.equal(batch["lang"], lang)), ALPHABET):
                    if len(words.words):
                        waiting.setdefault(lang, []).append(words)
                    if sum(len(w.words) for w in waiting.get(lang, [])) >= SHARD_WORDS:
                        yield from flush(lang)
        for lang in list(waiting):
            yield from flush(lang)

    shards = texts.mapInArrow(count, "lang string, phrase string, count long")
    # A shard emits each phrase once, so summing before the shuffle would only cost memory.
    summed = shards.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return materialize(summed.filter(F.col("count") >= min_count), "phrases")


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def frequent_phrases(documents: DataFrame, max_words: int, min_count: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, phrase, words, count)`` of the phrases of up to ``max_words`` words found ``min_count`` times or more.

    ``words`` is the array of the phrase's words; the empty phrase counts all words of the language.
    """
    texts = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), text_or_empty(text).alias("text"))
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    found = last = _counts(texts, min(2, max_words), min_count).withColumn("words", words)
    for length in range(3, max_words + 1):
        shorter = last.filter(F.size("words") == length - 1)
        known = build_sieve(shorter, [F.col("lang"), *[F.get("words", F.lit(i)) for i in range(length - 1)]])
        last = _counts(texts, length, min_count, known).withColumn("words", words)
        found = found.unionByName(last)
    return found


def collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    absorbed_percent: int = 50,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words by how far they exceed chance.

    A phrase found ``a`` times is cut where the parts explain it best: with parts found ``l`` and ``r`` times its
    score is the least ``floor(1000000 * a * a / (l * r))``, ties to the first cut. A phrase that lies inside a
    longer one goes when the longer one has at least ``absorbed_percent`` of its count. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Texts of a null language count as ``und``, null texts as empty; repeated rows count each time; other columns
    are ignored; ties in score and count go by the phrase. A text longer than a shard is a shard of its own.
    """
    found = frequent_phrases(documents, max_words, min_count, lang, text)
    counts = found.filter("phrase <> ''").select("lang", "phrase", "count")
    candidates = found.filter(F.size("words") > 1).select("lang", "phrase", "words", F.col("count").alias("a"))
    size = F.size("words")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("left"),
        _part(F.col("words"), F.col("cut") + 1, size - F.col("cut")).alias("right"),
    )
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])) for side in ("left", "right")]
    scored = cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).withColumn("score", _score())
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    lengths = F.sequence(F.lit(2), size - 1)
    inside = F.flatten(
        F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(F.col("words"), i, n)))
    )
    longer = (
        candidates.filter(size > 2).select("lang", F.explode(inside).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    absorbed = F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False))
    kept = lowest.join(longer, ["lang", "phrase"], "left").filter(~absorbed).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # Ranks come from places in one global order, since one language may hold most phrases.
    placed = with_positions(kept, ["lang", F.desc("score"), F.desc("a"), "phrase"])
    totals = found.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    languages = materialize(placed.groupBy("lang").agg(F.min("position").alias("first")).join(totals, "lang"), "languages")
    rank = F.col("position") - F.col("first") + 1
    return placed.join(languages, "lang").filter(rank <= top).select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score() -> Column:
    """``floor(1000000 * a * a / (l * r))`` in exact integers; the products may pass 64 bits."""
    return F.expr("1000000 * cast(a as decimal(19, 0)) * a div (cast(l as decimal(19, 0)) * r)")
