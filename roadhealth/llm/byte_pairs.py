"""Byte-level BPE: texts to token ids and back, by joins with the merge table.

Every encoding task keeps an in-process database with the merges. The bytes of new words are rows of one table; a
recursive query joins neighbours with the merges and contracts each word's leftmost pair of least rank until no
pair is left. Ids are decoded by looking them up in the vocabulary, put together in their order.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.text import text_or_empty
from roadhealth.llm.words import as_list, byte_slices

#: Words whose token ids a Python worker remembers, at about 200 bytes each; beyond it those not met lately are forgotten.
_KNOWN_WORDS = 600_000
#: New words contracted together, which bound the database's tables.
_WORDS_AT_ONCE = 50_000
#: Bytes of text cut into words together; the arrays this takes are many times as large.
_SLICE_BYTES = 1 << 20
#: Tokens decoded together, unless one text has more.
_TOKENS_AT_ONCE = 1_000_000
#: Bytes from which on equal pairs of a word are contracted together; one at a time would take a step for each.
_LONG_WORD = 40

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: What an apostrophe splits off a word, by length.
_ENDINGS = (("s", "t", "m", "d"), ("re", "ve", "ll"))

_PAIRS = """
    pairs AS (
        SELECT p.*, q.after AS beyond, merged::BIGINT << 32 | p.place AS pair{more}
        FROM parts p LEFT JOIN parts q ON q.place = p.after LEFT JOIN merges m ON m.first = p.token AND m.second = q.token
        WHERE NOT p.done
    )"""
_RECURSION = """
WITH RECURSIVE parts AS (
    SELECT word, place, token, after, false AS done FROM new_bytes
    UNION ALL
    (WITH {step})
)
SELECT word, token FROM parts WHERE done ORDER BY word, place"""
_ONE_PAIR = _RECURSION.format(
    step=_PAIRS.format(more="") + """,
    best AS (SELECT word, min(pair) AS best, arg_min(after, pair) AS gone FROM pairs GROUP BY word)
    SELECT word, place, CASE WHEN pair = best THEN (best >> 32)::INT ELSE token END,
        CASE WHEN pair = best THEN beyond ELSE after END, best IS NULL
    FROM pairs JOIN best USING (word) WHERE gone IS NULL OR gone <> place"""
)
# Of a run of equal tokens every other pair is contracted, from the left.
_EQUAL_PAIRS = _RECURSION.format(
    step=_PAIRS.format(more=", alone, row_number() OVER (PARTITION BY p.word ORDER BY p.place) AS nth") + """,
    best AS (SELECT word, min(pair) AS best, arg_min(alone, pair) AS one FROM pairs GROUP BY word),
    equal AS (
        SELECT word, place, after, nth - row_number() OVER (PARTITION BY word ORDER BY place) AS run
        FROM pairs JOIN best USING (word) WHERE pair = best OR (pair >> 32 = best >> 32 AND NOT one)
    ),
    chosen AS (
        SELECT place AS kept, after AS gone FROM equal QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY place) % 2 = 1
    )
    SELECT word, place, CASE WHEN kept IS NULL THEN token ELSE (best >> 32)::INT END,
        CASE WHEN kept IS NULL THEN after ELSE beyond END, best IS NULL
    FROM pairs JOIN best USING (word) LEFT JOIN chosen ON kept = place
    WHERE place NOT IN (SELECT gone FROM chosen)"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a token in base 64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer's own regular expressions see it."""
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\s", _SPACE), (r"\p{L}", _LETTER), (r"\p{N}", _NUMBER)):
        matched = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), dtype=np.uint32)] = kind
    return classes


def split_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 texts start, as byte offsets.

    A word is a run of letters, of numbers or of other symbols, with one blank before it; an apostrophe with its
    ending; or white space, whose last character before a word stands alone unless it is that blank.
    """
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _character_classes()[chars]
    first = np.zeros(len(chars) + 3, dtype=bool)  # texts' first characters, with room to look ahead
    first[np.searchsorted(byte_at, offsets)] = True
    first[len(chars) :] = True
    follows = ~first[: len(chars)]
    start = ~follows
    start[1:] |= kinds[1:] != kinds[:-1]
    blank_before = np.zeros(len(chars), dtype=bool)
    blank_before[1:] = (chars[:-1] == 32) & follows[1:]
    before_word = np.zeros(len(chars), dtype=bool)
    before_word[:-1] = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & follows[1:]
    start |= before_word
    start &= ~(blank_before & (kinds != _SPACE))

    marks = np.flatnonzero(start & (chars == ord("'")))
    ahead = np.append(chars, [0, 0, 0])
    for length, endings in enumerate(_ENDINGS, 1):
        for ending in endings:
            fits = ~first[marks + 1]
            for i, letter in enumerate(ending, 1):
                fits &= (ahead[marks + i] == ord(letter)) & ~first[marks + i]
            start[marks[fits] + 1] = False
            after = marks[fits] + length + 1
            start[after[after < len(chars)]] = True
    return byte_at[start]


class _Tables:
    """The database of one Python worker."""

    def __init__(self, path: str):
        import duckdb

        ranks = read_ranks(path)
        merges = [
            (ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        first, second, merged = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        # Equal pairs must be contracted one by one where the new token makes a pair of lower rank.
        lower = {int(t) for pair in (first, second) for t in pair[merged < pair]}
        self._whole = {t: np.uint32(rank).tobytes() for t, rank in ranks.items()}  # words that are tokens themselves
        self.known = self._whole.copy()
        self._older: dict[bytes, bytes] = {}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": tempfile.gettempdir()})
        self._keep("merges", first=first, second=second, merged=merged, alone=np.isin(merged, list(lower)))

    def _keep(self, name: str, **columns) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS FROM given")
        self._db.unregister("given")

    def _contract(self, words: list[bytes], query: str) -> None:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        places = np.arange(lengths.sum(), dtype=np.int32)
        tokens = self._bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = places + 1
        after[np.cumsum(lengths) - 1] = -1
        self._keep("new_bytes", word=np.repeat(np.arange(len(words), dtype=np.int32), lengths), place=places, token=tokens, after=after)
        found = self._db.execute(query).fetchnumpy()
        packed = np.asarray(found["token"]).astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(np.asarray(found["word"]), minlength=len(words)))
        self.known.update((w, packed[a:b]) for w, a, b in zip(words, [0, *ends.tolist()], ends.tolist(), strict=False))

    def learn(self, words: list[bytes]) -> None:
        """Find the token ids of the words that are new."""
        if len(self.known) - len(self._whole) > _KNOWN_WORDS // 2:
            self.known, self._older = self._whole.copy(), self.known
        new = [w for w in words if w not in self.known]
        self.known.update((w, self._older[w]) for w in new if w in self._older)
        new = [w for w in new if w not in self._older]
        short, long = [w for w in new if len(w) < _LONG_WORD], [w for w in new if len(w) >= _LONG_WORD]
        for own, query in ((short, _ONE_PAIR), (long, _EQUAL_PAIRS)):
            for at in range(0, len(own), _WORDS_AT_ONCE):
                self._contract(own[at : at + _WORDS_AT_ONCE], query)


@lru_cache(maxsize=1)
def _tables(path: str) -> _Tables:
    """One database for all tasks of a Python worker."""
    return _Tables(path)


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> pa.Array:
    """The bytes of every id, and an empty entry for ids that the vocabulary lacks at the end."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decoded(tokens: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """The bytes of each text; ``offsets`` tell where its tokens begin."""
    found = vocabulary.take(pa.array(np.minimum(tokens, len(vocabulary) - 1)))
    ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), found.buffers()[2]])


def _decoded_parts(batch: pa.RecordBatch, vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch with its texts, in parts of few enough tokens to need little memory."""
    ids = pc.fill_null(batch["ids"], b"").cast(pa.large_binary())
    offsets = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + len(ids) + 1] // 4
    tokens, first = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4"), 0
    while first < len(batch):
        end = max(int(np.searchsorted(offsets, offsets[first] + _TOKENS_AT_ONCE, side="right")) - 1, first + 1)
        end = min(end, len(batch))
        own = offsets[first : end + 1]
        texts = _decoded(tokens[own[0] : own[-1]], own - own[0], vocabulary).cast(pa.binary())
        part = batch.slice(first, end - first)
        yield pa.RecordBatch.from_arrays([part["key"], part["ids"], texts], ["key", "ids", "decoded"])
        first = end


def _encoded(data: np.ndarray, offsets: np.ndarray, tables: _Tables) -> pa.Array:
    """Little-endian unsigned 32-bit ids of each text."""
    starts = split_starts(data, offsets)
    bounds = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    own = as_list(words.dictionary)
    tables.learn(own)
    ids = [tables.known[w] for w in own]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, codes = np.frombuffer(b"".join(ids), dtype="<u4"), words.indices.to_numpy()
    counts = lengths[codes]
    ends = np.cumsum(counts)
    at = np.arange(counts.sum()) + np.repeat((np.cumsum(lengths) - lengths)[codes] - (ends - counts), counts)
    text_ends = np.append(0, ends)[np.searchsorted(starts, offsets)] * 4
    packed = pa.py_buffer(np.ascontiguousarray(flat[at]))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(text_ends.astype(np.int64)), packed])


def encode_texts(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: each text's token ids, little-endian unsigned 32-bit; none for a null or empty text.

    ``ranks`` is the path of a rank file that every executor can read. Special tokens are ordinary text. Every
    row gets a row, repeated keys included; other columns are ignored. A long text is cut into words as a whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(ranks)
        for batch in batches:
            for first, data, offsets in byte_slices(batch["text"], _SLICE_BYTES):
                n = len(offsets) - 1
                ids = _encoded(data, offsets, tables) if len(data) else pa.repeat(pa.scalar(b"", pa.large_binary()), n)
                yield pa.RecordBatch.from_arrays([batch["key"].slice(first, n), ids.cast(pa.binary())], ["key", "ids"])

    rows = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """``(key, ids, decoded)``: the bytes that each row's ``ids`` stand for; none for null ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            yield from _decoded_parts(batch, vocabulary)

    rows = encoded.select(F.col(key).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)
