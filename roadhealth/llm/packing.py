"""Token sequences of fixed length, filled by bin completion over the histogram of piece lengths.

Pieces of one length are interchangeable, so the search works on at most ``capacity`` counts, whatever the
corpus holds. Two quick solutions come first: best fit, and fillings of least waste. Where neither reaches the
fewest sequences that the lengths allow, fillings around the largest piece left are tried in turn, least waste
first, as long as their waste leaves room for a better solution. Every piece then finds its place from its
position in the order of lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.ordering import with_positions
from roadhealth.llm.text import text_or_empty
from roadhealth.llm.words import as_list, byte_slices

#: Words whose token ids a Python worker remembers, at about 200 bytes each; beyond it the memory starts afresh.
_KNOWN_WORDS = 1_500_000
#: New words handed to the tokenizer together; one call for each would cost more than the words.
_WORDS_AT_ONCE = 2_000
#: Bytes of text cut into words together; every different word of such a slice is looked up once.
_SLICE_BYTES = 8 << 20
_GAPS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Symbols that, in a short row at the end of a word, are split off it together.
_CLOSING, _LONGEST_CLOSING = np.isin(np.arange(256), list(b".,;:!?#*$%&|")), 4
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def _ends_in_letter(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a Latin letter or a digit stands before each end; other signs may belong together with what follows."""
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    accented = (last >= 0x80) & (before >= 0xC3) & (before <= 0xC5)
    for lead, sign in b"\xc3\x97", b"\xc3\xb7", b"\xc4\xb0":  # two symbols, and the I whose dot becomes a sign of its own
        accented &= (before != lead) | (last != sign)
    return _LETTER_OR_DIGIT[last] | accented


def _split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of UTF-8 texts, closing symbols apart, and how many come before each of the ``offsets``."""
    solid = ~_GAPS[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    stems = stops.copy()
    for _ in range(_LONGEST_CLOSING):
        stems -= _CLOSING[data[stems - 1]] & (stems - 1 > starts)
    apart = (stems < stops) & _ends_in_letter(data, starts, stems)
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(stops - starts, out=bounds[1:])
    closings = np.flatnonzero(apart)
    cuts = np.insert(bounds, closings + 1, bounds[closings] + (stems - starts)[closings]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[solid])])
    first = np.searchsorted(starts, offsets)
    return words, first + np.append(0, np.cumsum(apart))[first]


def _lower_letters(word: bytes) -> bytes | None:
    """The word in lower case if it is Latin letters alone.

    Other words stay as they are: case and accents may change how the tokenizer splits them.
    """
    if word.isalpha():
        return word.lower()
    core = word.decode().lower()
    return core.encode() if core.isalpha() and max(core) < "\u0250" else None


class _WordTokens:
    """Token ids of texts, looked up word by word: this tokenizer never joins tokens across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case letters need no normalising and no splitting pattern, which cost more than the merges.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary, ending = self._tokenizer.get_vocab(), self._tokenizer.model.end_of_word_suffix
        self._closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._closes_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes], letters: bool) -> None:
        for at in range(0, len(words), _WORDS_AT_ONCE):
            group = words[at : at + _WORDS_AT_ONCE]
            if letters:
                found = self._letters.encode_batch_fast([b" ".join(group).decode()], add_special_tokens=False)[0]
                ids = np.asarray(found.ids, dtype="<u4")
                cuts = [0, *(np.flatnonzero(self._closes_word[ids]) + 1).tolist()]
            else:
                found = self._tokenizer.encode([w.decode() for w in group], is_pretokenized=True, add_special_tokens=False)
                ids = np.asarray(found.ids, dtype="<u4")
                cuts = np.searchsorted(np.asarray(found.word_ids, dtype=np.int64), np.arange(len(group) + 1)).tolist()
            packed = ids.tobytes()
            self._known.update((w, packed[4 * a : 4 * b]) for w, (a, b) in zip(group, pairwise(cuts), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each of the UTF-8 texts that ``offsets`` delimit."""
        words, first = _split_words(data, offsets)
        coded = words.dictionary_encode()
        own = as_list(coded.dictionary)
        new = [w for w in own if w not in self._known]
        if len(self._known) + len(new) > _KNOWN_WORDS:
            self._known, new = {}, own
        # Many new words are known ones with another case.
        lower = {word: _lower_letters(word) for word in new}
        self._learn([w for w in {*lower.values()} if w is not None and w not in self._known], letters=True)
        self._learn([word for word, letters in lower.items() if letters is None], letters=False)
        self._known.update((word, self._known[letters]) for word, letters in lower.items() if letters is not None)
        ids = pa.array([self._known[w] for w in own], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[first].tolist() if len(ids) else [0] * len(offsets)
        packed = memoryview(ids.buffers()[2] or b"")
        for start, end in pairwise(ends):
            yield bytes(packed[start:end])


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> _WordTokens:
    """One memory of words for all tasks of a Python worker."""
    return _WordTokens(path)


def tokenize_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces only where longer than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before the piece), ``length`` and ``ids`` (unsigned
    32-bit, little-endian). A null or empty text is the end id alone. ``tokenizer`` is the path of a
    tokenizer file that every executor can read: byte pairs with word ends, in lower case, split at white space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        closing = np.asarray([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first, data, offsets in byte_slices(batch["text"], _SLICE_BYTES):
                rows: list[tuple[int, int, bytes]] = []
                for i, ids in enumerate(tokens.encode(data, offsets), first):
                    ids += closing
                    rows += [(i, at // (4 * capacity), ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
                pieces = np.asarray([r[1] for r in rows], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].take(pa.array([r[0] for r in rows])), pa.array(pieces),
                        pa.array(pieces.astype(np.int64) * capacity), pa.array([len(r[2]) // 4 for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.binary()),
                    ],
                    ["key", "piece", "start", "length", "ids"],
                )

    rows = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


#: Steps of the search for a better packing, about a millisecond each.
_SEARCH_STEPS = 3_000
#: A solution: fillings, each a list of lengths with the largest first, and how often each is used.
Fillings = list[tuple[list[int], int]]


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, largest first, that fill ``room`` with the least waste; ``counts[n]`` pieces of length n are left.

    The sums that pieces up to each length can reach are kept as the bits of one number, so the least waste
    is exact. Of the fillings that reach it, the one with the largest pieces is taken: shorter pieces are
    easier to place later.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    every, reached, by_shorter = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        by_shorter.append(reached)
        # Groups of 1, 2, 4, ... pieces and a rest make up every number of pieces.
        left, group = min(int(counts[length]), room // length), 1
        while left and reached != every:
            group = min(group, left)
            reached |= (reached << (group * length)) & every
            left, group = left - group, 2 * group
    filled, filling = reached.bit_length() - 1, []
    for length, shorter in zip(reversed(lengths), reversed(by_shorter), strict=True):
        pieces = min(int(counts[length]), filled // length)
        while not shorter >> (filled - pieces * length) & 1:
            pieces -= 1
        filling += [length] * pieces
        filled -= pieces * length
    return filling


def _apply(counts: np.ndarray, filling: list[int], times: int) -> None:
    """Take the pieces of ``times`` fillings; give them back if it is negative."""
    used, uses = np.unique(filling, return_counts=True)
    counts[used] -= uses * times


def _often(counts: np.ndarray, filling: list[int]) -> int:
    """How many such fillings the pieces left can make."""
    used, uses = np.unique(filling, return_counts=True)
    return int((counts[used] // uses).min())


def _least_waste(counts: np.ndarray, capacity: int) -> Fillings:
    """Around the largest piece left always the filling of least waste, used while its lengths last."""
    counts, found = counts.copy(), []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            counts[largest] -= 1
            filling = [largest, *best_filling(capacity - largest, counts)]
            counts[largest] += 1
            times = _often(counts, filling)
            _apply(counts, filling, times)
            found.append((filling, times))
    return found


def _best_fit(counts: np.ndarray, capacity: int) -> Fillings:
    """Best fit, largest pieces first, for all sequences with equal room at once."""
    rooms: list[Fillings] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room < capacity and not rooms[room]:
                room += 1
            filling, times = rooms[room].pop() if rooms[room] else ([], left)
            each = min(room // length, left)  # the next piece fits best where the last one went
            now = min(times, left // each)
            if times > now and filling:
                rooms[room].append((filling, times - now))
            rooms[room - each * length].append((filling + [length] * each, now))
            left -= now * each
            room = length
    return [entry for entries in rooms for entry in entries]


def _undominated_fillings(room: int, counts: np.ndarray, most_waste: int) -> Iterator[list[int]]:
    """Fillings of ``room`` that waste at most ``most_waste``, least waste first.

    A filling is left out if one of its pieces, or none, could be exchanged for a larger one that is left: what
    the exchange sets free fits wherever the larger piece would have gone.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()[::-1]
    every, reached = (1 << (room + 1)) - 1, [1]
    for length in reversed(lengths):
        sums = reached[-1]
        for _ in range(min(int(counts[length]), room // length)):
            more = (sums | sums << length) & every
            if more == sums:
                break
            sums = more
        reached.append(sums)
    reached.reverse()  # reached[i]: sums of the pieces from lengths[i] on

    def exact(at: int, total: int) -> Iterator[list[int]]:
        if not total:
            yield []
            return
        for i in range(at, len(lengths)):
            if not reached[i] >> total & 1:
                return
            for uses in range(min(int(counts[lengths[i]]), total // lengths[i]), 0, -1):
                rest = total - uses * lengths[i]
                if reached[i + 1] >> rest & 1:
                    yield from ([lengths[i]] * uses + tail for tail in exact(i + 1, rest))

    for waste in range(min(most_waste, room) + 1):
        for filling in exact(0, room - waste):
            unused = {n for n in lengths if counts[n] > filling.count(n)}
            if not any(n + more in unused for n in {0, *filling} for more in range(1, waste + 1)):
                yield filling


def _complete(counts: np.ndarray, capacity: int, best: Fillings) -> Fillings:
    """A solution with fewer sequences than ``best`` if the search finds one in its steps."""
    counts, total = counts.copy(), int(counts @ np.arange(capacity + 1))
    fewest, path, used, waste = sum(times for _, times in best), [], 0, 0
    levels: list[Iterator[list[int]]] = []

    def open_level() -> None:
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        around = _undominated_fillings(capacity - largest, counts.copy(), (fewest - 1) * capacity - total - waste)
        counts[largest] += 1
        levels.append([largest, *filling] for filling in around)

    open_level()
    for _ in range(_SEARCH_STEPS):
        if not levels or fewest * capacity - total < capacity:
            break
        filling = next(levels[-1], None)
        lost = 0 if filling is None else capacity - sum(filling)
        if filling is None or waste + lost > (fewest - 1) * capacity - total:
            levels.pop()
            if path:
                last, times = path.pop()
                _apply(counts, last, -times)
                used, waste = used - times, waste - times * (capacity - sum(last))
            continue
        often = _often(counts, filling)
        times = often // 2 if often > 8 else 1  # what is left can still be filled otherwise
        if waste + times * lost > (fewest - 1) * capacity - total:
            times = 1
        _apply(counts, filling, times)
        path.append((filling, times))
        used, waste = used + times, waste + times * lost
        if counts.any():
            open_level()
            continue
        best, fewest = list(path), used
        last, times = path.pop()
        _apply(counts, last, -times)
        used, waste = used - times, waste - times * (capacity - sum(last))
    return best


def plan_fillings(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs ``(length, pieces, first sequence, offset)`` that place every piece, in order per length."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] = n
    if not counts.any():
        return []
    best = min(_best_fit(counts, capacity), _least_waste(counts, capacity), key=lambda found: sum(times for _, times in found))
    runs, sequence = [], 0
    for filling, times in _complete(counts, capacity, best):
        offset = 0
        for length in filling:
            runs.append((length, times, sequence, offset))
            offset += length
        sequence += times
    return runs


def pack(pieces: DataFrame, order: Sequence[str | Column], capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity``, filled without gaps.

    ``order`` should identify a piece, so that reruns agree; equal rows are placed each on its own. Only the
    count of pieces per length, at most ``capacity`` numbers, reaches the driver.
    """
    placed = with_positions(pieces, [length, *order], "_position")
    counts = {r[0]: r[1] for r in placed.groupBy(length).agg(F.count(F.lit(1))).collect()}
    runs = sorted(plan_fillings(counts, capacity), key=lambda r: r[0])
    ends = np.cumsum([r[1] for r in runs], dtype=np.int64)
    sequences, offsets = np.asarray([r[2] for r in runs], np.int64), np.asarray([r[3] for r in runs], np.int64)

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(position):
        import pandas as pd

        at = position.to_numpy()
        run = np.searchsorted(ends, at, side="right")
        first = np.concatenate([[0], ends])[run]
        return pd.DataFrame({"sequence_id": sequences[run] + at - first, "offset": offsets[run]})

    return placed.withColumn("_place", place("_position")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )
