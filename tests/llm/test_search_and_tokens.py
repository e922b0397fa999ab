"""Collocations, byte-level tokens and ranked search against brute-force versions, on texts made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from roadhealth.llm import byte_pairs, ranking
from roadhealth.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from roadhealth.llm.collocations import collocations
from roadhealth.llm.ranking import ranked_documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS = "doc_id long, text string, lang string, id string, term long, count int, phrase string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rows(texts, langs=("en", None, "fr")):
    return [(i, t, langs[i % len(langs)], "x", 1, 2, "y") for i, t in enumerate(texts)]


def _texts(seed, n, words):
    """Texts of few words, so that phrases repeat, with odd white space, marks and repeated rows."""
    rng = random.Random(seed)
    vocabulary = [*"abcdefgh", "É", "Ab", "x y", "漢字", "7"]
    joins = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(joins) for _ in range(rng.randint(0, words))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " .\n", "a b " * 3000]


def _collocations(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    found = set()
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in candidates.items():
            if not longer[phrase] or 100 * longer[phrase] < 50 * a:
                score, cut = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return found


def test_collocations_match_brute_force(spark):
    rows = _rows(_texts(1, 300, 40))
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    found = [tuple(r) for r in collocations(documents, top=50).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _collocations([(r[2], r[1]) for r in rows], 10, 50)


def _best(items, documents, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {i: Counter(pattern.findall(_lower(t))) for i, t in documents}
    n = {i: sum(c.values()) for i, c in held.items()}
    total, documents_with = sum(n.values()), sum(1 for v in n.values() if v)
    df, found = Counter(t for c in held.values() for t in c), []
    for item, text in items:
        scores = Counter()
        for term, times in Counter(pattern.findall(_lower(text))).items():
            weight = math.floor(1000 * math.log((2 * documents_with + 2) / (2 * df[term] + 1)))
            for i, tf in ((i, c[term]) for i, c in held.items() if c[term]):
                scores[i] += times * weight * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * n[i] * documents_with // total)))
        best = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda entry: (-entry[1], entry[0]))[:k]
        found += [(item, rank, i, s) for rank, (i, s) in enumerate(best, 1)]
    return sorted(found)


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_DOCUMENTS", 700)  # several shards, each of several steps
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", 7)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(60_000)]
    texts = [" ".join(words[(a := rng.randrange(59_000)) : a + rng.randint(0, 60)]) for _ in range(2500)] + _texts(3, 50, 20)
    items = [(i // 2, t) for i, t in enumerate([*texts[:20], "W1 w2 w1", None, "unheard of", "the"])]  # keys repeat
    documents = spark.createDataFrame(_rows(texts), DOCUMENTS)
    found = ranked_documents(spark.createDataFrame(items, "item_id long, text string"), documents, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _best(items, list(enumerate(texts)), 20)


def test_tokens_equal_those_of_the_tokenizer_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(4)
    parts = ["'", "s", "t", "re", "ve", "m", "ll", "d", " ", "  ", "\n", "a", "É", "1", "²", "!", "漢", "🙂", "é", "_", "՘", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    long = ["a" * 5001, "=" * 3000, "ab" * 900, "".join(rng.choice("abcdefghijkl") for _ in range(2500)), "don't stop " * 20_000]
    texts += [None, "", "<|endoftext|>", *long, *long[:2]]
    decoded = decode_ids(encode_texts(spark.createDataFrame(_rows(texts), DOCUMENTS), path), path).collect()
    assert len(decoded) == len(texts)
    for r in decoded:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


@pytest.mark.parametrize("job", [collocations, lambda d: ranked_documents(d.select("text", "doc_id"), d, query_key="doc_id")])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_empty_table_has_no_tokens(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    assert decode_ids(encode_texts(spark.createDataFrame([], DOCUMENTS), path), path).count() == 0


def test_few_tokens_are_decoded_at_once(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_TOKENS_AT_ONCE", 5)
    ids = [np.array(i, "<u4").tobytes() for i in ([0, 1, 2], [], [2, 1], [1] * 9, [0])] + [None]
    batch = pa.record_batch({"key": list(range(6)), "ids": pa.array(ids, pa.binary())})
    parts = list(byte_pairs._decoded_parts(batch, pa.array([b"a", b"bc", b"\xff", b""], pa.large_binary())))
    assert [len(p) for p in parts] == [3, 1, 2]
    assert [t for p in parts for t in p["decoded"].to_pylist()] == [b"abc\xff", b"", b"\xffbc", b"bc" * 9, b"a", b""]


def test_forgotten_words_keep_their_tokens(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_KNOWN_WORDS", 100)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    ranks = read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tables = byte_pairs._Tables(path)
    for first in (0, 40, 80, 120, 0, 20):
        words = [f"xq{'zj' * (i % 7)}{chr(97 + i % 26)}w" for i in range(first, first + 40)] + ["the", " of"]
        tables.learn(list(dict.fromkeys(w.encode() for w in words)))
        assert all(np.frombuffer(tables.known[w.encode()], "<u4").tolist() == library.encode_ordinary(w) for w in words)
        assert len(tables.known) <= len(ranks) + 100
