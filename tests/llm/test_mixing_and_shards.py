"""The production mix and shards of a documents table, against plain Python on rows made up for the test."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from roadhealth.llm import jobs

SOURCES = ("Web", "books", "code", "é", None)


@pytest.fixture(scope="module")
def texts():
    """Null, empty and blank texts, copies, one very long text, and a source that holds half of all rows."""
    odd = [None, "", " \n\t", "one\x0btwo", "é " * 7, "word " * 20_000, "a copy of this", "a copy of this"]
    return odd + [" ".join(f"w{i * j % 97}" for j in range(i % 150)) for i in range(600)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 7 == 0 else "en", _source(i), len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    return folder


def _source(doc_id):
    return "code" if doc_id % 2 else SOURCES[doc_id // 2 % 5]


def _targets(sizes: dict) -> dict:
    """150% of all words shared by weights 5, 2, 1 in turn; what a source may not take goes to the others."""
    order = sorted((s for s in sizes if s is not None), key=str) + [s for s in sizes if s is None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        free = sum(w for s, w in weights.items() if s not in full)
        shares = {s: left * w / free for s, w in weights.items() if s not in full}
        above = {s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not above:
            return full | shares
        full |= above


def test_mix_takes_what_the_weights_ask_for(spark, tables, texts):
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    sizes = Counter()
    for i, n in enumerate(words):
        sizes[_source(i)] += n
    targets = _targets(sizes)
    rows = jobs.mixed_sources(spark, tables).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == list(enumerate(words))
    taken = Counter()
    for r in rows:
        source = _source(r.doc_id)
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    for source, target in targets.items():
        # Whole documents only: a source may miss its target by half of its longest text.
        longest = max(n for i, n in enumerate(words) if _source(i) == source)
        assert abs(taken[source] - target) <= longest / 2 + 1
    again = jobs.mixed_sources(spark, tables).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_shards_hold_every_document_once(spark, tables, texts):
    rows = jobs.curve_shards(spark, tables).collect()
    raw = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(b) + 1, zlib.crc32(b)) for i, b in enumerate(raw)]
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
