"""Removal of passages that an earlier document already holds, found by doubling the window length.

Windows of half the length come first, and only a few of them: of every full window the half-length one
with the smallest hash, which equal full windows choose alike. Where such a half window occurs in one text
only, nothing around it can repeat. The rest are extended to twice their length and compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.hashing import WordHashes, mix, slices
from roadhealth.llm.skew import join_hot_keys
from roadhealth.llm.text import text_or_empty
from roadhealth.workspace import materialize


def _words_digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def _chosen_halves(hashes: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all half windows, and for every word the half window chosen by the full one it starts."""
    half = window - window // 2
    halves = hashes.windows(half)
    choices = window - half + 1
    if len(halves) < choices:
        return halves, np.empty(0, dtype=np.int64)
    offsets = np.lib.stride_tricks.sliding_window_view(halves, choices).argmin(axis=1)
    return halves, offsets + np.arange(len(offsets))


def _summaries(documents: DataFrame, window: int) -> DataFrame:
    """Per row its word count, a digest of its words and the chosen half windows with their places."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes_out, places_out, lengths = [], [], [], [0]
            for _, _, hashes in slices(batch["text"]):
                halves, chosen = _chosen_halves(hashes, window)
                for start, end in zip(hashes.bounds[:-1], hashes.bounds[1:], strict=True):
                    own = np.unique(chosen[start : max(end - window + 1, start)])
                    counts.append(end - start)
                    hashes_out.append(halves[own])
                    places_out.append(own - start)
                    lengths.append(lengths[-1] + len(own))
            digests = [_words_digest(t.encode().split()) for t in batch["text"].to_pylist()]
            seeds = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate([np.empty(0, np.uint64), *hashes_out]).view(np.int64)),
                    pa.array(np.concatenate([np.empty(0, np.int64), *places_out]).astype(np.int32)),
                ],
                ["hash", "place"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), seeds),
                ],
                ["key", "n_words", "digest", "seeds"],
            )

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(
        summarise, f"key {kind}, n_words long, digest binary, seeds array<struct<hash:long,place:int>>"
    )


def _extended(candidates: DataFrame, window: int) -> DataFrame:
    """The full windows around every surviving half window, as two hashes and the first word's place."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            for first, _, hashes in slices(batch["text"]):
                _, chosen = _chosen_halves(hashes, window)
                full = hashes.windows(window)
                for i, (start, end) in enumerate(zip(hashes.bounds[:-1], hashes.bounds[1:], strict=True), first):
                    alive = np.asarray(places[i].values) + start
                    own = np.arange(start, max(end - window + 1, start))
                    own = own[np.isin(chosen[own], alive)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(batch["key"][i], len(own)),
                            pa.array(full[own].view(np.int64)),
                            pa.array(mix(hashes.words[own] ^ hashes.words[own + window - 1]).astype(np.uint32).view(np.int32)),
                            pa.array((own - start).astype(np.int32)),
                        ],
                        ["key", "hash", "check", "place"],
                    )

    kind = candidates.schema["key"].dataType.simpleString()
    return candidates.select("key", "text", "places").mapInArrow(extend, f"key {kind}, hash long, check int, place int")


def _without(removals: DataFrame, window: int) -> DataFrame:
    """Per text with repeated windows: the words they cover, as ranges, and a digest of the words left."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests, ranges = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"], strict=True):
                words = text.encode().split()
                starts = np.sort(np.asarray(places.values))
                breaks = np.flatnonzero(np.diff(starts) > window) + 1
                runs = [(int(r[0]), int(r[-1]) + window) for r in np.split(starts, breaks)]
                kept, at = [], 0
                for begin, end in runs:
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                removed.append(len(words) - len(kept))
                digests.append(_words_digest(kept))
                ranges.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(removed, pa.int64()), pa.array(digests, pa.binary()), pa.array(ranges, kind)],
                ["key", "n_removed", "kept_digest", "removed"],
            )

    kind = removals.schema["key"].dataType.simpleString()
    return removals.select("key", "text", "places").mapInArrow(
        cut, f"key {kind}, n_removed long, kept_digest binary, removed array<struct<start:int,end:int>>"
    )


def repeated_passages(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the words to remove because an earlier document holds the passage they stand in.

    A word goes when it lies in a run of ``window`` words that also starts in a document with a smaller key.
    Runs are judged on the input, not on what is left. Returns ``key``, ``n_words``, ``n_removed``,
    ``removed`` (word ranges, end exclusive) and ``kept_digest`` (SHA-256 of the kept words, joined by one
    space). A null text has no words; texts shorter than the window stay whole; other columns are ignored.
    Keys must be unique.
    """
    documents = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    summaries = materialize(_summaries(documents, window), "summaries")
    # Copies of a text share its seeds, so one text stands for all of them.
    firsts = summaries.groupBy("digest").agg(F.min("key").alias("first"))
    texts = summaries.join(firsts, "digest").filter("key = first")
    seeds = texts.select("key", F.explode("seeds").alias("s")).select("key", "s.hash", "s.place")
    repeated = seeds.groupBy("hash").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low <> high")
    alive = seeds.join(repeated.select("hash"), "hash").groupBy("key").agg(F.collect_list("place").alias("places"))
    candidates = materialize(documents.join(alive, "key"), "candidates")

    windows = materialize(_extended(candidates, window), "windows")
    earliest = (
        windows.groupBy("hash", "check").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("n_rows"))
        .filter("low <> high").drop("high")
    )
    later = (
        join_hot_keys(windows, materialize(earliest, "earliest"), ["hash", "check"]).filter("key > low").groupBy("key").agg(F.collect_list("place").alias("places"))
    )
    cut = _without(candidates.drop("places").join(later, "key"), window)

    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    copied = (F.col("key") > F.col("first")) & (F.col("n_words") >= window)
    return (
        summaries.drop("seeds").join(firsts, "digest").join(cut, "key", "left")
        .select(
            F.col("key").alias(key), "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, everything).otherwise(F.coalesce("removed", nothing)).alias("removed"),
            F.when(copied, F.unhex(F.sha2(F.lit(""), 256))).otherwise(F.coalesce("kept_digest", "digest")).alias("kept_digest"),
        )
    )
