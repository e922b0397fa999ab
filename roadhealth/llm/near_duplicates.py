"""Near-duplicate documents by an exact Jaccard join over word n-grams.

The order of all n-grams is cut into fragments. Overlaps are counted in each fragment by itself and
summed per pair of documents, so neither a long document nor a hot n-gram has to meet its partner whole in
one task. Before that, exact bounds thin out the work:

* documents with equal n-gram sets are one document from the start;
* a document can only link to others if enough of the n-grams at the front of its order occur elsewhere;
* pairs are only formed over the rarest n-grams of both, not within a group that is already linked, and only
  if small bitmaps of both leave room for enough n-grams in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.components import connected_components
from roadhealth.llm.hashing import WordHashes, mix, slices
from roadhealth.llm.skew import join_hot_keys
from roadhealth.llm.text import text_or_empty
from roadhealth.workspace import materialize

#: N-grams per fragment when looking for those that several documents share.
FRAGMENT_NGRAMS = 1_000_000
#: Fragments of the n-gram order in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 4
#: 64-bit words of the parity bitmap that bounds how many n-grams two documents can share.
BITMAP_WORDS = 8
#: Share of its n-grams by which a document's front exceeds what a link needs at least.
FRONT_MARGIN = 0.1


def _ngram_sets(hashes: WordHashes, width: int) -> Iterator[np.ndarray]:
    """Each document's distinct n-grams in hash order; a shorter text counts as one n-gram."""
    windows, whole = hashes.windows(width), hashes.whole()
    for i, (start, end) in enumerate(zip(hashes.bounds[:-1], hashes.bounds[1:], strict=True)):
        if end - start >= width:
            yield np.unique(windows[start : end - width + 1])
        else:
            yield whole[i : i + 1] if end > start else windows[:0]


def _fingerprint(ngrams: np.ndarray) -> int:
    return int(np.add.reduce(mix(ngrams + np.uint64(0x632BE59BD9B4E019)))) if len(ngrams) else 0


def _signed(values: np.ndarray | list[int]) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest n-grams that a document of ``size`` shares with one it links to."""
    return (percent * size + 99) // 100


def _margin(size: np.ndarray | int) -> np.ndarray | int:
    return np.maximum(1, np.floor(FRONT_MARGIN * np.asarray(size))).astype(np.int64)


def _digests(documents: DataFrame, width: int) -> DataFrame:
    """Per row the size of its n-gram set and two fingerprints of it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, firsts = [], [], []
            for _, _, hashes in slices(batch["text"], ignore_case=True):
                for ngrams in _ngram_sets(hashes, width):
                    sizes.append(len(ngrams))
                    sums.append(_fingerprint(ngrams))
                    firsts.append(int(np.bitwise_xor.reduce(mix(ngrams))) if len(ngrams) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes, pa.int64()), _signed(sums), _signed(firsts)], ["key", "size", "print", "print2"]
            )

    kind = documents.schema["key"].dataType.simpleString()
    return documents.mapInArrow(digest, f"key {kind}, size long, print long, print2 long")


def _fronts(documents: DataFrame, width: int, percent: int, fragments: int) -> DataFrame:
    """The n-grams at the front of every document's order, packed by fragment of the order.

    N-grams that several sets of one batch hold are credited to those sets here and passed on once, marked
    by set 0: a passage that a third of all documents hold then reaches a fragment once per batch.
    """
    step = (1 << 64) // fragments + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, owners = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for _, _, hashes in slices(batch["text"], ignore_case=True):
                for ngrams in _ngram_sets(hashes, width):
                    size = len(ngrams)
                    front = min(size, size - _needed(size, percent) + int(_margin(size))) if size else 0
                    tokens.append(ngrams[:front])
                    owners.append(np.full(front, _fingerprint(ngrams), dtype=np.uint64))
            token, owner = np.concatenate(tokens), np.concatenate(owners)
            order = np.lexsort((owner, token))
            token, owner = token[order], owner[order]
            own_first = np.ones(len(token), dtype=bool)
            own_first[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
            token, owner = token[own_first], owner[own_first]
            shared, first = _shared(token)
            credited, credits = np.unique(owner[shared], return_counts=True)
            owner = np.where(shared, np.uint64(0), owner)
            keep = ~shared | first
            token, owner = token[keep], owner[keep]
            cuts = np.searchsorted(token // np.uint64(step), np.arange(fragments + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled, pa.int32()),
                    pa.array([token[cuts[f] : cuts[f + 1]].tobytes() for f in filled], pa.binary()),
                    pa.array([owner[cuts[f] : cuts[f + 1]].tobytes() for f in filled], pa.binary()),
                    pa.array([credited.tobytes() if f == filled[0] else b"" for f in filled], pa.binary()),
                    pa.array([credits.astype(np.int64).tobytes() if f == filled[0] else b"" for f in filled], pa.binary()),
                ],
                ["fragment", "tokens", "owners", "credited", "credits"],
            )

    return documents.select("text").mapInArrow(
        pack, "fragment int, tokens binary, owners binary, credited binary, credits binary"
    )


def _shared(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of a sorted array have an equal neighbour, and which are the first of their value."""
    same = token[1:] == token[:-1]
    shared, first = np.zeros(len(token), dtype=bool), np.ones(len(token), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    first[1:] = ~same
    return shared, first


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _count_shared(fragment: pa.Table) -> pa.Table:
    """One row per n-gram of this fragment that several sets hold and set that holds it, plus the credits."""
    token, owner = _joined(fragment["tokens"], np.uint64), _joined(fragment["owners"], np.uint64)
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    fresh = np.ones(len(token), dtype=bool)
    fresh[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    token, owner = token[fresh], owner[fresh]
    shared, _ = _shared(token)
    sets = owner[shared & (owner != 0)]
    counts = np.concatenate([np.ones(len(sets), np.int64), _joined(fragment["credits"], np.int64)])
    sets = np.concatenate([sets, _joined(fragment["credited"], np.uint64)])
    return pa.table({"print": _signed(sets), "shared": pa.array(counts, pa.int64())})


def _ngrams(documents: DataFrame, width: int) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, h in slices(batch["text"], ignore_case=True) for s in _ngram_sets(h, width)]
            lengths = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *sets])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(pa.array(lengths), _signed(flat))], ["key", "ngrams"]
            )

    kind = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "text").mapInArrow(expand, f"key {kind}, ngrams array<long>")


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair's overlap, summed over the fragments, and whether its Jaccard similarity reaches ``percent``."""
    parts = sets.select("key", "size", F.explode("fragments").alias("f")).select("key", "size", "f.part", "f.ngrams")
    left = parts.toDF("a", "size_a", "part", "ngrams_a")
    right = parts.toDF("b", "size_b", "part", "ngrams_b")
    overlap = F.sum(F.size(F.array_intersect("ngrams_a", "ngrams_b"))).alias("overlap")
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(overlap)
        .withColumn("linked", 100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap")))
        .select("a", "b", "overlap", "linked")
    )


def _reach(size: Column, shared: Column, percent: int) -> Column:
    """The largest partner that a document can link to, given how many of its n-grams occur elsewhere."""
    return F.floor((100 + percent) * shared / percent) - size


def _candidates(documents: DataFrame, digests: DataFrame, width: int, percent: int) -> DataFrame:
    """Documents that may link to another text, with their shared n-grams from rare to frequent."""
    sets = digests.filter("size > 0").groupBy("print", "print2").agg(F.min("key").alias("key"), F.first("size").alias("size"))
    ngrams = digests.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    fragments = max(16, int(ngrams) // FRAGMENT_NGRAMS)
    shared = (
        _fronts(documents, width, percent, fragments)
        .groupBy("fragment")
        .applyInArrow(_count_shared, "print long, shared long")
        .groupBy("print")
        .agg(F.sum("shared").alias("shared"))
    )
    least = F.greatest(F.lit(1), F.floor(FRONT_MARGIN * F.floor((percent * F.col("size") + 99) / 100)))
    likely = materialize(shared.join(sets, "print").filter(F.col("shared") >= least).select("key", "size"), "likely")
    held = materialize(
        _ngrams(documents.join(likely.select("key"), "key", "left_semi"), width), "ngrams"
    )
    tokens = held.select("key", F.explode("ngrams").alias("ngram"))
    frequent = tokens.groupBy("ngram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    needed = F.floor((percent * F.col("size") + 99) / 100)
    return (
        tokens.join(frequent, "ngram")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("n", "ngram"))).alias("shared"))
        .join(likely, "key")
        .filter(F.size("shared") >= needed)
        .withColumn("reach", _reach(F.col("size"), F.size("shared"), percent))
        .withColumn("front", F.slice("shared", F.lit(1), (F.size("shared") - needed + 1).cast("int")))
        .withColumn("ngrams", F.transform("shared", lambda s: s["ngram"]))
        .withColumn("inner", F.size("shared") - F.ceil(2 * percent * F.col("size") / (100 + percent)) + 1)
        .select(
            "key", "size", "reach", "inner", F.size("shared").alias("shared"), F.transform("front", lambda s: s["ngram"]).alias("front"),
            F.array(*[_fragment(part) for part in range(OVERLAP_FRAGMENTS)]).alias("fragments"),
            F.struct(*[_parities(word).alias(f"w{word}") for word in range(BITMAP_WORDS)]).alias("bitmap"),
        )
    )


def _fragment(part: int) -> Column:
    """One fragment of the n-gram order: hashes are uniform, so equal ranges hold equal shares."""
    bits = 64 - (OVERLAP_FRAGMENTS - 1).bit_length()
    return F.struct(
        F.lit(part).alias("part"), F.filter("ngrams", lambda g: F.shiftrightunsigned(g, bits) == part).alias("ngrams")
    )


def _parities(word: int) -> Column:
    """One word of a bitmap whose bits tell whether an odd number of the document's n-grams fall on them."""
    own = F.filter("ngrams", lambda g: F.shiftrightunsigned(g, 6).bitwiseAND(BITMAP_WORDS - 1) == word)
    bit = F.transform(own, lambda g: F.call_function("shiftleft", F.lit(1).cast("long"), g.bitwiseAND(63).cast("int")))
    return F.reduce(bit, F.lit(0).cast("long"), lambda bits, b: bits.bitwiseXOR(b))


def _bitmaps_allow(percent: int) -> Column:
    """Whether two documents can share enough: every bit that differs stands for an n-gram only one of them has."""
    differing = sum(
        (F.bit_count(F.col(f"bitmap_a.w{w}").bitwiseXOR(F.col(f"bitmap_b.w{w}"))) for w in range(BITMAP_WORDS)), F.lit(0)
    )
    most = F.col("shared_a") + F.col("shared_b") - differing
    return (100 + percent) * most >= 2 * percent * (F.col("size_a") + F.col("size_b"))


def _feasible() -> Column:
    return (F.col("size_a") <= F.col("reach_b")) & (F.col("size_b") <= F.col("reach_a"))


def _front_meets() -> Column:
    """The smaller of two linked documents shares more of itself, so a shorter front of it holds a common n-gram."""
    return F.when(F.struct("size_a", "key_a") < F.struct("size_b", "key_b"), F.col("inner_a")).otherwise(F.col("inner_b"))


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Per row the size of its n-gram set and the smallest key that it reaches over links.

    Two documents link when their sets of distinct ``width``-word n-grams (words compared without regard to
    the case of A-Z) have a Jaccard similarity of ``percent`` or more. A text of fewer words counts as one
    n-gram; one without words, or null, links to nothing. Returns ``key``, ``n_ngrams`` and ``component``
    (the row's own key when nothing links to it); rows may repeat a key, and other columns are ignored.
    """
    documents = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    digests = materialize(_digests(documents, width), "digests")
    sets = materialize(_candidates(documents, digests, width, percent), "sets")
    front = sets.select("key", "size", "reach", "inner", "shared", "bitmap", F.posexplode("front").alias("place", "ngram")).select(
        "key", "size", "reach", (F.col("place") < F.col("inner")).alias("inner"), "shared", "bitmap", "ngram"
    )

    # First every document meets one hub per n-gram: the one with the most n-grams in common with others.
    hubs = front.groupBy("ngram").agg(F.max_by(F.struct("key", "size", "reach"), F.struct(F.col("reach") - F.col("size"), "key")).alias("hub"))
    spokes = (
        front.select(F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("reach").alias("reach_a"), "ngram")
        .join(hubs, "ngram")
        .select("a", F.col("hub.key").alias("b"), "size_a", "reach_a", F.col("hub.size").alias("size_b"), F.col("hub.reach").alias("reach_b"))
        .filter((F.col("a") != F.col("b")) & _feasible())
        .select("a", "b").distinct()
    )
    met = materialize(_overlaps(spokes, sets, percent), "links")
    links = met.filter("linked").select("a", "b")
    groups = connected_components(links)

    # What is left are pairs between groups: each smaller group of an n-gram against all others there.
    labelled = materialize(
        front.join(groups.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key")),
        "fronts",
    )
    largest = (
        labelled.groupBy("ngram", "component").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"))
        .groupBy("ngram").agg(
            F.max_by("component", F.struct("n", "component")).alias("main"), F.min("least").alias("least"), F.count(F.lit(1)).alias("groups")
        )
        .filter("groups > 1")
    )
    mixed = labelled.join(largest, "ngram").filter(F.col("reach") >= F.col("least"))
    names = ["key", "size", "reach", "inner", "shared", "bitmap", "component"]
    left = mixed.filter("component <> main").select("ngram", "main", *[F.col(n).alias(f"{n}_a") for n in names])
    right = mixed.select("ngram", *[F.col(n).alias(f"{n}_b") for n in names])
    between = (
        left.join(right, "ngram")
        .filter(F.col("component_a") != F.col("component_b"))
        .filter((F.col("component_b") == F.col("main")) | (F.col("key_a") < F.col("key_b")))
        .filter(_feasible() & _front_meets() & _bitmaps_allow(percent))
        .select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
        .distinct()
    )
    more = materialize(_overlaps(between, sets, percent), "links")
    groups = connected_components(links.union(more.filter("linked").select("a", "b")))

    firsts = digests.filter("size > 0").groupBy("print", "print2").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n_rows"))
    components = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "print", "print2", F.coalesce("component", "first").alias("component"), "n_rows"
    )
    return join_hot_keys(digests, materialize(components, "components"), ["print", "print2"], "left").select(
        F.col("key").alias(key), F.col("size").alias("n_ngrams"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component"),
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest key stays."""
    groups = near_duplicate_groups(documents, key, text)
    return documents.join(groups.filter(F.col("component") == F.col(key)).select(key), key, "left_semi")
