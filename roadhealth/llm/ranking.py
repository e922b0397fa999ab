"""Exact ranked search of documents by their words, with term weights and length normalisation in integers.

Postings are searched in shards. Within one, a query's short lists are summed first, term at a time, into one
list of partial scores. That list then takes part, with its own largest score as bound, in a walk over the
documents together with the long lists: ranges of documents whose bounds cannot reach the best scores so far
are skipped, the others are scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.llm.sieve import Sieve, build_sieve, word_hashes
from roadhealth.llm.text import text_or_empty
from roadhealth.llm.words import alphabet, cut_words
from roadhealth.workspace import materialize

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHABET = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Documents per shard and queries per block, which bound the memory of one search task.
SHARD_DOCUMENTS = 16_384
BLOCK_QUERIES = 2_048
#: Documents that the walk scores or skips together.
_STEP = 512
#: A query's lists are summed term at a time until they hold this share of the shard's documents together.
_SHORT_SHARE = 0.125


def term_counts(texts: DataFrame, wanted: Sieve | None = None) -> DataFrame:
    """``(id, n, terms)``: each text's number of terms and how often it holds each, as ``array<(term, tf)>``.

    With ``wanted`` only terms that pass it are listed; ``n`` counts all. ``texts`` has ``id`` and non-null ``text``.
    """

    def count(batches):
        pair = pa.struct([("term", pa.string()), ("tf", pa.int64())])
        for batch in batches:
            lengths = np.zeros(len(batch), dtype=np.int64)
            rows, terms, tfs = [np.empty(0, np.int64)], [], [np.empty(0, np.int64)]
            for part in cut_words(batch["text"], ALPHABET):
                lengths += np.bincount(part.rows, minlength=len(batch))
                coded = part.words.dictionary_encode()
                own, n = part.rows, len(coded.dictionary)
                codes = coded.indices.to_numpy()
                if wanted is not None and n:
                    kept = wanted.passes(word_hashes(coded.dictionary))[codes]
                    own, codes = own[kept], codes[kept]
                found, tf = np.unique(own * max(n, 1) + codes, return_counts=True)
                rows.append(found // max(n, 1))
                terms.append(coded.dictionary.take(pa.array(found % max(n, 1))).cast(pa.string()))
                tfs.append(tf)
            bounds = np.searchsorted(np.concatenate(rows), np.arange(len(batch) + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays(
                [pa.concat_arrays([pa.array([], pa.string()), *terms]), pa.array(np.concatenate(tfs))], fields=list(pair)
            )
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds), pairs)], ["id", "n", "terms"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(count, f"id {kind}, n long, terms array<struct<term:string,tf:long>>")


@dataclass
class Postings:
    """One term's documents of a shard by place, what each gains, and the most that one of each range gains."""

    documents: np.ndarray
    gains: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, documents: np.ndarray, gains: np.ndarray, ranges: int) -> Postings:
        highs = np.zeros(ranges, dtype=np.int64)
        np.maximum.at(highs, documents // _STEP, gains)
        return cls(documents, gains, highs)


def _sum_lists(lists: list[tuple[Postings, int]], documents: int) -> Postings:
    """Several lists as one of summed gains."""
    sums = np.zeros(documents, dtype=np.int64)
    for postings, times in lists:
        sums[postings.documents] += times * postings.gains
    held = np.flatnonzero(sums)
    return Postings.of(held, sums[held], -(-documents // _STEP))


def best_documents(lists: list[tuple[Postings, int]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents, ties to the earlier place; scores of 0 do not count.

    ``lists`` holds the postings of each of the query's terms and how often the query names it.
    """
    lists = sorted(lists, key=lambda entry: len(entry[0].documents))
    held = np.cumsum([len(p.documents) for p, _ in lists])
    short = int(np.searchsorted(held, _SHORT_SHARE * documents, side="right"))
    summed = _sum_lists(lists[:short], documents)
    walked = [(summed, 1), *lists[short:]]
    bounds = sum(times * p.highs for p, times in walked)
    # The k-th best partial score is a first bar: full scores only grow.
    bar = int(np.partition(summed.gains, -k)[-k]) if len(summed.gains) >= k else 1
    edges = [np.searchsorted(p.documents, np.arange(len(bounds) + 1) * _STEP) for p, _ in walked]
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(len(bounds)):
        if bounds[at] < bar:
            continue
        full = np.zeros(_STEP, dtype=np.int64)
        for (postings, times), edge in zip(walked, edges, strict=True):
            own = slice(edge[at], edge[at + 1])
            full[postings.documents[own] - at * _STEP] += times * postings.gains[own]
        good = np.flatnonzero(full >= bar)
        if len(good):
            places, scores = np.append(places, good + at * _STEP), np.append(scores, full[good])
            if len(scores) > k:
                best = np.sort(np.argsort(-scores, kind="stable")[:k])
                places, scores = places[best], scores[best]
            if len(scores) == k:
                bar = max(bar, int(scores.min()))
    return places, scores


def _search(k: int):
    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        ids, places = np.unique(postings["id"].to_numpy(), return_inverse=True)
        terms, gains = postings["term_no"].to_numpy(), postings["gain"].to_numpy()
        order = np.lexsort((places, terms))
        terms, places, gains = terms[order], places[order], gains[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        ends = [*starts[1:], len(terms)] if len(starts) else []
        ranges = -(-len(ids) // _STEP)
        index = {
            int(terms[a]): Postings.of(places[a:b], gains[a:b], ranges) for a, b in zip(starts, ends, strict=True)
        }
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, wanted in zip(queries["query_no"].to_pylist(), queries["terms"].to_pylist(), strict=True):
            lists = [(index[t["term_no"]], t["times"]) for t in wanted if t["term_no"] in index]
            if lists:
                best, scores = best_documents(lists, len(ids), k)
                out.append((np.full(len(best), query), ids[best], scores))
        columns = [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*out, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_no", "id", "score"], map(pa.array, columns), strict=True)))

    return search


def _gain(n_documents: int, n_terms: int) -> Column:
    """What a document of ``n`` terms gains from holding a term of weight ``w`` ``tf`` times."""
    norm = F.expr(f"75 + (25 * n * {n_documents}L) div {max(n_terms, 1)}L")
    return F.expr("w * ((1000000000 * tf) div (1000 * tf + 12 * norm))"), norm


def ranked_documents(
    queries: DataFrame, documents: DataFrame, k: int = 20, query_key: str = "item_id", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every query, by the terms they share; all others when fewer share any.

    Both tables have a key and a ``text``. A term held by ``df`` of the ``N`` documents with terms weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms, where all hold ``L``, gains
    ``w * (10**9 * tf div (1000 * tf + 12 * m))`` per term of the query, repeats included, with
    ``m = 75 + 25 * n * N div L``. Returns ``query_key``, ``rank`` (from 1), ``key`` and ``score``; equal scores go
    by the document's key. Null texts have no terms and take no part; every row of ``queries`` is a query of its
    own, so a repeated key has its ranks several times. Document keys must be unique whole numbers.
    """
    asked = queries.select(F.col(query_key).alias("query"), text_or_empty("text").alias("text"))
    asked = materialize(asked.withColumn("id", F.monotonically_increasing_id()), "queries")
    named = term_counts(asked).select(F.col("id").alias("query_no"), F.explode("terms").alias("t")).select("query_no", "t.term", F.col("t.tf").alias("times"))
    named = materialize(named, "query_terms")
    wanted = build_sieve(named.select("term").distinct(), [F.col("term")])

    texts = documents.select(F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text"))
    counted = materialize(term_counts(texts, wanted), "term_counts")
    n_documents, n_terms = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select("id", "n", F.explode("terms").alias("t")).select("id", "n", "t.term", "t.tf")
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1)))
    weights = materialize(
        named.select("term").distinct().join(held.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term")
        .select("term", F.monotonically_increasing_id().alias("term_no"), weight.alias("w")),
        "weights",
    )
    gain, norm = _gain(n_documents, n_terms)
    shards = -(-max(n_documents, 1) // SHARD_DOCUMENTS)
    blocks = -(-max(asked.count(), 1) // BLOCK_QUERIES)
    everywhere = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards)]

    def part(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    postings = (
        held.join(weights, "term").withColumn("norm", norm)
        .select("id", "term_no", gain.alias("gain"), part("id", shards).alias("shard"), everywhere[0].alias("block"))
    )
    lists = (
        named.join(weights, "term").groupBy("query_no").agg(F.collect_list(F.struct("term_no", "times")).alias("terms"))
        .select("query_no", "terms", part("query_no", blocks).alias("block"), everywhere[1].alias("shard"))
    )
    found = (
        lists.groupBy("block", "shard").cogroup(postings.groupBy("block", "shard"))
        .applyInArrow(_search(k), "query_no long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_no").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(asked.select(F.col("id").alias("query_no"), "query"), "query_no").select(
        F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score"
    )
