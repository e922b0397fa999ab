"""A filter of keys by hash, of bounded size: it may let other keys pass, but never holds one of its own back.

Spark builds it from a table of any size; Python tasks ask it before they emit rows, and an exact join or
count sorts out what passed by chance. With more keys than bits it lets more pass, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter (16 MB), and bits per key while there are fewer.
_MOST_BITS, _BITS_PER_KEY = 1 << 27, 16
#: Bits that Spark keeps in one of its bitmaps, and the seed of its ``xxhash64``.
_BITMAP_BITS, _SEED = 1 << 15, 42


class Sieve:
    """Bits at the hashes of the keys it was built from."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether a key of each hash may be among the filter's own."""
        at = hashes & (8 * len(self._bits) - 1)
        return (self._bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def word_hashes(words: pa.Array) -> np.ndarray:
    """Spark's ``xxhash64`` of every word."""
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(w, _SEED) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64)


def joint_hash(hashes: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for a key of several words, which depends on their order."""
    return reduce(np.bitwise_xor, [h << i for i, h in enumerate(hashes)])


def build_sieve(keys: DataFrame, parts: Sequence[Column]) -> Sieve:
    """The filter of the keys whose words are ``parts``, hashed as ``joint_hash`` does."""
    bits = _BITMAP_BITS
    rows = keys.count()
    while bits < min(_BITS_PER_KEY * rows, _MOST_BITS):
        bits *= 2
    hashed = reduce(lambda a, b: a.bitwiseXOR(b), [F.shiftleft(F.xxhash64(p), i) for i, p in enumerate(parts)])
    place = hashed.bitwiseAND(bits - 1) + 1  # Spark's bitmaps number their bits from 1
    maps = (
        keys.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    out = np.zeros(bits // 8, dtype=np.uint8)
    for r in maps.collect():  # at most 16 MB in all
        start = (r["bucket"] - 1) * _BITMAP_BITS // 8
        out[start : start + _BITMAP_BITS // 8] = np.frombuffer(r["bits"], dtype=np.uint8)
    return Sieve(out)
