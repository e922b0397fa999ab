"""Words of whole columns of texts, found without a loop over the words, for use inside Arrow-fed tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_WORD, _GAP, _BREAK = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text cut at once, which bounds the memory beside the text itself.
_SLICE_BYTES = 4 << 20


def alphabet(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte of a UTF-8 text is: part of a word, a gap between words or a break between phrases."""
    kinds = np.full(256, _WORD, dtype=np.uint8)
    kinds[list(gaps)] = _GAP
    kinds[list(breaks)] = _BREAK
    return kinds


@dataclass
class Words:
    """The words of some texts in order, A-Z in lower case.

    ``rows`` tells the text of each word; ``phrases`` changes wherever a break or a text's end lies between two words.
    """

    words: pa.Array
    rows: np.ndarray
    phrases: np.ndarray


def _cut(data: np.ndarray, offsets: np.ndarray, first_row: int, kinds: np.ndarray) -> Words:
    kind = kinds[data]
    solid = kind == _WORD
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(stops - starts, out=bounds[1:])
    letters = _LOWER[data[solid]]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(words, rows + first_row, np.cumsum(kind == _BREAK, dtype=np.int64)[starts] + rows)


def as_list(words: pa.Array) -> list[bytes]:
    """The values of a binary array without nulls, several times faster than ``to_pylist``."""
    offsets = np.frombuffer(words.buffers()[1] or b"\0" * 4, dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    data = bytes(words.buffers()[2] or b"")
    return [data[a:b] for a, b in pairwise(offsets.tolist())]


def byte_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets of the texts)`` over slices of about ``size`` bytes of a column of non-null texts.

    A slice holds at least one text, however long it is.
    """
    texts = texts.cast(pa.large_binary())
    n, first = len(texts), 0
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), n)
        own = offsets[first : end + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = end


def cut_words(texts: pa.Array, kinds: np.ndarray) -> Iterator[Words]:
    """The words of a column of non-null texts, slice by slice."""
    for first, data, offsets in byte_slices(texts):
        if len(data):
            yield _cut(data, offsets, first, kinds)
