"""Exact top-k search by inner product, pruned by MaxScore.

Each dimension of the integer vectors is a query term whose posting list holds the vectors that gain from
it. Terms whose largest gains together cannot lift a vector over the current k-th score are non-essential:
scores are first added up over the essential terms, and the others are only looked up for vectors that can
still compete. Vectors are searched in shards of bounded size and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and queries per block, which bound the memory of one search task.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 2_048


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * component)`` for every component; null when one is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, scaled)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    rows = [np.asarray(v.values, dtype=np.int64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_of_shard(query: np.ndarray, postings: np.ndarray, highs: np.ndarray, lows: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the shard's ``k`` best, with every row that ties with the last; ``skip`` takes no part.

    ``postings`` has a row per dimension, ``highs`` and ``lows`` are its extremes.
    """
    gains = np.maximum(np.maximum(query * highs, query * lows), 0)
    terms = np.argsort(-gains, kind="stable")
    rest = np.concatenate([np.cumsum(gains[terms][::-1])[::-1], [0]])  # most that the terms from here on can add
    n = postings.shape[1]
    first = np.arange(min(n, 16 * k + 1))
    first = first[first != skip]
    seen = query @ postings[:, first]
    bar = np.partition(seen, len(seen) - k)[len(seen) - k] if len(seen) >= k else None
    essential = len(terms) if bar is None else int(np.searchsorted(-rest, -bar, side="right"))
    essential = min(max(essential, 1), len(terms))
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    rows = np.arange(n)
    step = max(1, (len(terms) - essential + 3) // 4)
    for at in range(essential, len(terms), step):
        if bar is not None:
            alive = scores + rest[at] >= bar
            rows, scores = rows[alive], scores[alive]
        more = terms[at : at + step]
        scores = scores + query[more] @ postings[np.ix_(more, rows)]
    keep = rows != skip
    rows, scores = rows[keep], scores[keep]
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows, scores = rows[scores >= last], scores[scores >= last]
    return rows, scores


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        wanted, stored = _matrix(queries["vector"]), _matrix(vectors["vector"])
        width = max(wanted.shape[1], stored.shape[1])
        wanted, stored = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (wanted, stored))
        query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, postings = ids[order], np.ascontiguousarray(stored[order].T)
        largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(stored).max(initial=0)) * width
        if largest < 2**53:  # then floating point is exact, and faster
            wanted, postings = wanted.astype(np.float64), postings.astype(np.float64)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids) and width:
            highs, lows = postings.max(axis=1), postings.min(axis=1)
            own = np.searchsorted(ids, query_ids)
            own = np.where((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids), own, -1)
            for query_id, query, skip in zip(query_ids, wanted, own, strict=True):
                rows, scores = top_of_shard(query, postings, highs, lows, k, int(skip))
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[rows[best]], scores[best].astype(np.int64)))
        columns = [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "id", "score"], map(pa.array, columns), strict=True)))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products among all other vectors, ties to the smaller id.

    ``vectors`` has ``id`` (unique long) and ``vector`` (array of long); rows with a null vector take no part.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; all others when there are fewer than ``k``.
    """
    usable = vectors.filter("vector is not null").select("id", "vector", is_query.alias("is_query"))
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-max(rows, 1) // SHARD_VECTORS), -(-max(asked, 1) // BLOCK_QUERIES)

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    queries = usable.filter("is_query").select("id", "vector", part(blocks).alias("block"), everywhere(shards).alias("shard"))
    stored = usable.select("id", "vector", everywhere(blocks).alias("block"), part(shards).alias("shard"))
    found = (
        queries.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard"))
        .applyInArrow(_search(k), "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
