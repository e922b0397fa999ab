"""The corpus jobs against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter
from importlib import resources
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadhealth.llm import packing
from roadhealth.llm.chat import CONTROL_STRINGS, escape, fold_events, formatted_chats, parse, render, unescape
from roadhealth.llm.hashing import slices
from roadhealth.llm.licences import find_licences, known_digests
from roadhealth.llm.maxscore import quantised, top_k
from roadhealth.llm.mixing import cyclic_targets, mix_to_targets, repeat_as_taken
from roadhealth.llm.near_duplicates import near_duplicate_groups
from roadhealth.llm.packing import best_filling, pack, plan_fillings, tokenize_pieces
from roadhealth.llm.quality import keep_good, quality_verdicts
from roadhealth.llm.repeats import repeated_passages
from roadhealth.llm.secrets import mask_live_secrets, scan_secrets, span_list
from roadhealth.llm.sharding import hilbert_index, hilbert_shards
from roadhealth.llm.skew import join_hot_keys

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, size int"


def _prose(seed: int, words: int) -> list[str]:
    picks = np.random.default_rng(seed).integers(0, 4000, words)
    return [f"w{p}" if i % 6 else "the" for i, p in enumerate(picks)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1, 300)
    near, far = list(base), list(base)
    for i in range(0, 300, 60):
        near[i] = "changed"
    for i in range(0, 300, 12):
        far[i] = "changed"
    passage = " ".join(_prose(2, 60))
    return {
        0: " ".join(base), 1: " ".join(near), 2: " ".join(far), 3: " ".join(base).upper(), 4: " ".join(base), 5: None, 6: "",
        7: " \n\t ", 8: "two words", 9: "two words", 10: "Two\x0bWords", 11: f"before {passage} after",
        12: f"{passage} and more", 13: "é" * 50, 14: " ".join(_prose(3, 30_000)), 15: "a b c d e " * 40,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Every text, with columns whose names clash with those that the operators use."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_do_not_depend_on_place():
    import pyarrow as pa

    texts = ["one two", "", "two one two", " one\ttwo "]
    (_, _, hashes), = slices(pa.array(texts))
    words = [hashes.words[a:b].tolist() for a, b in pairwise(hashes.bounds)]
    assert words[0] == words[3]
    assert words[2][0] == words[2][2] == words[0][1] and words[1] == []


def _linked_groups(texts):
    """Per text the size of its set of 5-word n-grams and the smallest text that it reaches over links."""
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


def _found_groups(documents):
    return {r.doc_id: (r.n_ngrams, r.component) for r in near_duplicate_groups(documents).collect()}


def test_near_duplicates_match_brute_force(documents, texts):
    expected = _linked_groups(texts)
    assert _found_groups(documents) == expected
    assert expected[1][1] == 0 and expected[2][1] != 0


def test_near_duplicates_close_to_the_threshold(spark):
    """Copies edited so that many pairs lie just above or below the threshold, and groups join through few links."""
    texts, rng = {}, np.random.default_rng(5)
    for family, length in enumerate([40, 150, 400, 1500]):
        base = _prose(10 + family, length)
        for _ in range(40):
            copy = list(base)
            for at in rng.integers(0, length, int(rng.uniform(0.005, 0.05) * length) + 1):
                copy[at] = f"e{rng.integers(0, 10**6)}"
            texts[len(texts)] = " ".join(copy)
    expected = _linked_groups(texts)
    assert 8 < len({component for _, component in expected.values()}) < len(texts) - 8
    assert _found_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_repeated_passages_match_brute_force(documents, texts):
    words, first = {i: _words(t) for i, t in texts.items()}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).digest())
    found = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept_digest)) for r in repeated_passages(documents).collect()}
    assert found == expected
    assert expected[12][1] == 60


def test_quality_rules(documents, texts):
    found = {r.doc_id: r for r in quality_verdicts(documents).collect()}
    assert {i for i, r in found.items() if r.base_failed} == {5, 6, 7, 8, 9, 10, 13, 15}
    assert found[15].n_repeat_words == 200 and found[0].kept
    kept = keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_live_secrets_are_masked_and_shared_examples_stay(spark):
    # Made-up credentials.
    shared, own = "token = 'abc123def456'", 'see "password: hunter2hunter2" here'
    rows = [(1, f"é {shared}", "a"), (2, shared, "b"), (3, own, "a"), (4, "token=abc", "a"), (5, None, None)]
    others = {i: f"{i} {shared}" for i in range(10, 20)}
    rows += [(i, text, f"owner {i}") for i, text in others.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in scan_secrets(docs, F.col("source"), F.col("source")).withColumn("list", span_list(F.col("spans"))).collect()}
    assert found[1].list == "assign:2:23" and found[3].list == "assign:5:29" and found[4].list == "" and found[5].list == ""
    masked = {r.doc_id: r.text for r in mask_live_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert masked == {1: f"é {shared}", 2: shared, 3: 'see "password: [SECRET]" here', 4: "token=abc", 5: None, **others}


def test_secrets_of_few_owners_or_of_copied_documents_look_live(spark):
    # Made-up credentials.
    leaked, copied = "token = 'abc123def456'", "see token = 'fed654cba321'"
    rows = [(1, f"one {leaked}", "a"), (2, f"two {leaked}", "b"), *((i, copied, f"owner {i}") for i in range(10, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = scan_secrets(docs, F.col("source"), F.col("source")).collect()
    assert len(found) == 22 and all(s.live for r in found for s in r.spans)
    assert {(s.n_owners, s.n_repositories) for r in found if r.doc_id >= 10 for s in r.spans} == {(1, 1)}


def test_hilbert_curve_visits_neighbours(spark):
    points = spark.range(512).selectExpr("id % 8 as x", "id div 8 % 8 as y", "id div 64 as z")
    rows = points.withColumn("h", hilbert_index([F.col(c) for c in "xyz"], 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in pairwise(rows))


def test_shards_are_even_and_gapless(documents, empty):
    rows = hilbert_shards(documents, ["source", "lang", "n_chars"], ["doc_id"], shards=3).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards(empty, ["source"], ["doc_id"]).count() == 0


def test_shards_tell_texts_with_a_long_common_prefix_apart(spark):
    rows = spark.range(40).withColumn("source", F.concat(F.lit("common_crawl_"), (F.col("id") % 2).cast("string")))
    placed = hilbert_shards(rows, ["source"], ["id"], shards=2).collect()
    assert {(r.shard, r.source) for r in placed} == {(0, "common_crawl_0"), (1, "common_crawl_1")}


def test_packing_fills_sequences_without_gaps(spark):
    lengths = [int(n) for n in np.random.default_rng(5).integers(1, 101, 2000)] + [100] * 5 + [7] * 900
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    sequences = {}
    for r in pack(pieces, ["id"], capacity=100).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert placed[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(placed)) and sum(placed[-1]) <= 100
    assert len(sequences) <= 1.02 * sum(lengths) / 100 + 1
    assert plan_fillings({}, 100) == []


def test_many_short_pieces_fill_a_long_sequence():
    runs = plan_fillings({1: 5000}, 2048)
    assert sum(pieces for _, pieces, _, _ in runs) == 5000
    assert max(first + pieces for _, pieces, first, _ in runs) == 3


def test_a_filling_wastes_as_little_as_possible():
    rng = np.random.default_rng(8)
    for _ in range(200):
        counts = np.zeros(41, dtype=np.int64)
        np.add.at(counts, rng.integers(3, 41, 8), 1)
        sums = {0}
        for length in np.repeat(np.arange(41), counts).tolist():
            sums |= {s + length for s in sums}
        filling = best_filling(40, counts)
        assert sum(filling) == max(s for s in sums if s <= 40)
        assert all(filling.count(n) <= counts[n] for n in filling)


def _planned(lengths, capacity):
    """Number of sequences, after checking that every piece has a place and none overlap."""
    runs = plan_fillings(Counter(lengths), capacity)
    rows = sorted((first + i, offset, length) for length, pieces, first, offset in runs for i in range(pieces))
    assert sorted(length for _, _, length in rows) == sorted(lengths)
    for (sequence, offset, length), (following, start, _) in pairwise([*rows, (None, 0, 0)]):
        assert start == (offset + length if following == sequence else 0) and offset + length <= capacity
    return len({r[0] for r in rows})


def _fewest_sequences(lengths, capacity):
    """The optimum, by the best way to fill sequences with every subset of the pieces."""
    best = {0: (1, 0)}  # subset: sequences, and what the last of them holds
    for subset in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                n, held = best[subset ^ (1 << i)]
                options.append((n, held + length) if held + length <= capacity else (n + 1, length))
        best[subset] = min(options)
    return best[(1 << len(lengths)) - 1][0]


def test_packing_finds_the_fewest_sequences():
    assert _planned([41, 53, 39, 49, 51, 17, 40, 35, 27, 35, 33, 37, 51, 52], 100) == 6
    rng = np.random.default_rng(12)
    for capacity in (10, 25, 100):
        for _ in range(40):
            lengths = rng.integers(1 + capacity // 8, 1 + capacity * 3 // 4, 10).tolist()
            assert _planned(lengths, capacity) == _fewest_sequences(lengths, capacity)
    many = rng.integers(1, 2049, 30_000).tolist()  # lengths this even fill nearly all room
    assert _planned(many, 2048) <= 1.01 * sum(many) / 2048
    assert _planned([700] * 5001, 2048) == 2501


def test_mix_meets_its_targets(spark):
    sizes = np.random.default_rng(6).integers(0, 500, 900)
    rows = [(i, None if i % 3 == 0 else f"s{i % 3}", int(n), 0.5 + i % 4) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "key long, source string, size long, prior double")
    targets = cyclic_targets(docs, (5, 2, 1), share=1.5, cap=2.0)
    taken = mix_to_targets(docs, targets, cap=2.0).collect()
    assert len(taken) == 900 and all(r.taken in (0, r.size, 2 * r.size) for r in taken)
    for target in {r.target for r in taken}:
        assert abs(sum(r.taken for r in taken if r.target == target) - target) <= 5  # of about 70,000; copies are whole
    assert abs(sum({r.target for r in taken}) - 1.5 * sizes.sum()) < 1


def test_mixed_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "a\nb  c", 1), (2, "d e", 2), (3, None, 3)], "doc_id long, text string, _times int")
    taken = spark.createDataFrame([(1, 3, 6), (2, 2, 0), (3, 0, 0)], "key long, size long, taken long")
    assert [tuple(r) for r in repeat_as_taken(docs, taken).collect()] == [(1, "a\nb  c", 1)] * 2


def test_prose_in_other_languages_passes_the_rules(spark):
    # Made-up prose without any of the listed stop words.
    words = "над тихой рекой медленно поднимался густой туман".split()
    prose = " ".join(words[(i * i + i // 7) % 7] + "аеиоуы"[i % 6] for i in range(60))
    docs = spark.createDataFrame([(1, prose, "ru"), (2, prose, None), (3, prose, "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: (r.kept, r.failed_rules) for r in quality_verdicts(docs).collect()} == {
        1: (True, []), 2: (True, []), 3: (False, ["stop_words"])
    }


def test_secrets_of_a_text_match_brute_force(spark):
    """Credentials made up for the test, in texts with characters of one to four bytes."""
    rng = np.random.default_rng(9)
    parts = ["token = '", "Api_Key:", "password=", "AKIA" + "Z9" * 9, "AKIA12", "0a1b2c3d" * 3, "f" * 23, "abc+/=.", "\n", " ", "é", "🙂", "'", "-x"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(400)] + [None, "", "AKIA" + "A" * 16, " ".join(["ab12" * 6] * 700)]
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = scan_secrets(docs, F.lit("a"), F.lit("b")).collect()
    for r in found:
        expected = []
        for rank, (name, (pattern, group, least)) in enumerate(kinds.items()):
            matches = re.finditer(pattern, texts[r.doc_id] or "")
            expected += [(m.start(), rank, m.end(), name) for m in matches if len(m[group]) >= least]
        assert [(s.start, s.rank, s.end, s.kind) for s in r.spans if s.rank < 3] == sorted(expected)
    masked = {r.doc_id: r.text for r in mask_live_secrets(docs, F.lit("a"), F.lit("b")).collect()}
    for r in found:
        out, at, octets = b"", 0, (texts[r.doc_id] or "").encode()
        for start, end in sorted((s.value_from, s.value_to) for s in r.spans if s.live):
            out += octets[at:start] + b"[SECRET]" if start >= at else b""
            at = max(at, end)
        assert masked[r.doc_id] == (None if texts[r.doc_id] is None else (out + octets[at:]).decode())


def test_a_text_may_hold_very_many_secrets(spark):
    # Made-up digests; with time that grew with their square this would take several minutes.
    text = " ".join(f"{i:032x}" for i in range(1, 100_001))
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    assert mask_live_secrets(docs, F.col("source"), F.col("source")).first().text == " ".join(["[SECRET]"] * 100_000)


def test_search_matches_brute_force(spark):
    vectors = np.random.default_rng(7).normal(size=(300, 16))
    vectors[10] = vectors[20]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 16), (302, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", quantised("v").alias("vector"))
    whole = np.floor(vectors * 256)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(order, 1)}
    assert {tuple(r) for r in top_k(table, F.col("id") % 50 == 0).collect()} == expected


def test_licences_match_whole_units_only(spark):
    texts = ["RELEASED under the MIT licence", "Prose.\nCopyright 2020 X\nLicensed under the Apache License, v2.0\nMore.", "about the MIT License", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.licences) for r in find_licences(docs, known_digests(spark)).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["Apache-2.0"]), 2: (None, []), 3: (None, [])}


def test_full_licence_texts_are_found(spark):
    folder, names = resources.files("roadhealth.llm").joinpath("licence_texts"), ["MIT", "Apache-2.0", "BSD-3-Clause", "GPL-3.0", "MPL-2.0"]
    rows = [(n, f"Copyright (c) 2020 A. Holder\n\n{folder.joinpath(n + '.txt').read_text('utf-8')}") for n in names]
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_digests(spark)).collect()
    assert {r.doc_id: (r.licence, r.licences) for r in found} == {n: (n, [n]) for n in names}


def test_full_licence_texts_are_found_at_any_line_width(spark):
    folder, rows = resources.files("roadhealth.llm").joinpath("licence_texts"), []
    for file in folder.iterdir():
        paragraphs = re.split(r"\n\s*\n", file.read_text("utf-8"))
        for width in (60, 66, 72, 79, 100, 10**6):
            body = "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False) for p in paragraphs)
            rows.append((f"{file.name.removesuffix('.txt')} {width}", f"Copyright (c) 2020 A. Holder\nCopyright Some Company\n\n{body}"))
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_digests(spark)).collect()
    assert len(found) == len(rows)
    assert [r.doc_id for r in found if r.licence != re.split("[ ~]", r.doc_id)[0]] == []


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    log = [
        (1, 0, 0, "user", "delta", "Hel"), (1, 1, 0, "user", "delta", "lo"), (1, 2, 1, "assistant", "delta", "bad"),
        (1, 3, 1, "assistant", "regenerate", None), (1, 4, 1, "assistant", "delta", "<|end|> \\ok"), (1, 5, 2, "user", "delta", "x"),
        (1, 6, 2, "user", "edit", "y"), (1, 7, 2, "user", "delta", "z"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    (row,) = render(fold_events(events)).collect()
    assert parse(row.formatted) == [("user", "Hello"), ("assistant", "<|end|> \\ok"), ("user", "yz")]
    assert [unescape(row.formatted[r.start : r.end]) for r in row.loss] == ["<|end|> \\ok"]
    assert formatted_chats(events).first().n_turns == 3
    assert unescape(escape("<|a|>\\|\\><")) == "<|a|>\\|\\><"


def test_no_control_string_survives_escaping():
    """Texts made up of pieces of control strings."""
    rng = np.random.default_rng(13)
    parts = [*CONTROL_STRINGS, "\\", "<", "|", ">", "/", "s>", "[", "INST]", "<<", "SYS>>", "x", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 7)))
        escaped = escape(text)
        assert unescape(escaped) == text and not any(c in escaped for c in CONTROL_STRINGS)


def test_joins_keep_all_rows_of_hot_keys(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(6000)] + [(-1, None)], "id long, k long")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("low")).filter("k is not null and k % 2 = 0")
    low = {r.k: r.low for r in table.collect()}
    every = rows.collect()
    found = [tuple(r) for r in join_hot_keys(rows, table, ["k"]).select("id", "low").collect()]
    assert sorted(found) == sorted((r.id, low[r.k]) for r in every if r.k in low)
    found = {r.id: r.low for r in join_hot_keys(rows, table, ["k"], "left").collect()}
    assert found == {r.id: low.get(r.k) for r in every}


def test_checksum_is_that_of_the_text(documents, texts):
    sums = documents.select("doc_id", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("c")).collect()
    assert {r.doc_id: r.c for r in sums} == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}


@pytest.mark.parametrize("job", [near_duplicate_groups, repeated_passages, quality_verdicts])
def test_empty_tables_give_no_rows(empty, job):
    assert job(empty).count() == 0


def test_word_by_word_tokens_equal_those_of_the_whole_text(spark):
    """Odd words made up for the test: accents, digits, symbols in a row, rare letters and white space."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        "Été, été. ÉTÉ!? naïve### naïve,%%% don't a.b, x1². İx, Ⱥb. Ǆ. K, ŉ, ſ. µ, »,",
        "e\u0301te, a\u00a0b,\u2003c.. .,, , x\x1fy \x85 <| x<|endoftext|>, ;;;:",
        "", " \n ", "word " * 3000, "w" * 5000,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {}
    for r in sorted(tokenize_pieces(rows, path).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    whole = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        expected = [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == expected


def test_closing_symbols_are_words_of_their_own_after_letters():
    """Words made up for the test; each text's words are counted from its first byte."""
    texts = ["Den, x2..", "", "ÉTÉ!? ×. İ,", " a", "b ,, (. a.b"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    words, first = packing._split_words(np.frombuffer(data, np.uint8), offsets)
    assert [w.decode() for w in words.to_pylist()] == ["Den", ",", "x2", "..", "ÉTÉ", "!?", "×.", "İ,", "a", "b", ",,", "(.", "a.b"]
    assert first.tolist() == [0, 4, 4, 8, 9, 13]
