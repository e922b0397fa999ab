"""Vectorised 64-bit hashes of words and of runs of words, for use inside Arrow-fed tasks.

Words are runs of bytes other than the six ASCII white-space characters, so UTF-8 text needs no decoding.
Hashes depend on the words alone and agree between tasks and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD_CASE = _FOLD.copy()
_FOLD_CASE[65:91] = _FOLD[97:123]

#: Odd multipliers, for bytes within a word and for words within a run.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
#: Bytes of text and words hashed at once, which bounds the memory beside the text itself.
_SLICE_BYTES = 4 << 20
_BLOCK_WORDS = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _power_table(base: int, log_size: int) -> np.ndarray:
    steps = np.full(1 << log_size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` modulo 2**64, and their inverses."""
    log_size = max(12, (max(n, 1) - 1).bit_length())
    inverse = pow(base, -1, 1 << 64)
    return _power_table(base, log_size)[:n], _power_table(inverse, log_size)[:n]


def _run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair, independent of where the run lies."""
    if not len(values):
        return np.zeros(len(starts), dtype=np.uint64)
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return (sums[ends] - sums[starts]) * down[np.minimum(starts, len(values) - 1)]


class WordHashes:
    """Hashes of the words of several documents, laid end to end.

    ``words[bounds[i]:bounds[i + 1]]`` are those of document ``i`` of the slice.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ignore_case: bool):
        solid = ~_SPACE[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(starts, offsets)
        self.words = np.empty(len(starts), dtype=np.uint64)
        table = _FOLD_CASE if ignore_case else _FOLD
        for a in range(0, len(starts), _BLOCK_WORDS):
            s, e = starts[a : a + _BLOCK_WORDS], stops[a : a + _BLOCK_WORDS]
            self.words[a : a + _BLOCK_WORDS] = _run_sums(table[data[s[0] : e[-1]]], s - s[0], e - s[0], _BYTE_BASE)
        self.words = mix(self.words)

    def whole(self) -> np.ndarray:
        """One hash per document over its whole word sequence."""
        return mix(_run_sums(self.words, self.bounds[:-1], self.bounds[1:], _WORD_BASE))

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on; only starts inside a document are meaningful.

        A document's windows are those at ``bounds[i] .. bounds[i + 1] - width``.
        """
        starts = np.arange(max(len(self.words) - width + 1, 0))
        return mix(_run_sums(self.words, starts, starts + width, _WORD_BASE))


def slices(texts: pa.Array, ignore_case: bool = False) -> Iterator[tuple[int, int, WordHashes]]:
    """``(first, end, hashes)`` over consecutive slices of a column of non-null texts.

    A slice holds about 4 MB of text, or a single longer document.
    """
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), n)
        own = offsets[first : end + 1]
        yield first, end, WordHashes(data[own[0] : own[-1]], own - own[0], ignore_case)
        first = end
