"""Hashes of words and byte strings, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
#: One random value per byte; A-Z share those of a-z.
BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64)
LOWERED = BYTES.copy()
LOWERED[65:91] = BYTES[97:123]
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
#: An odd base and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2^64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), 2**64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:n]


def text_slices(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of whole texts, about ``size`` at a time, with the texts' offsets in them.  NULL is empty."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes of the lower-cased words that white space parts."""

    def __init__(self) -> None:
        self.up, self.down = Powers(BASE), Powers(INVERSE)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and each text's offsets in them."""
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~BLANK[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LOWERED[data] * self.up.upto(n), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down.upto(n + 1)[starts])
        return hashes, np.searchsorted(starts, offsets)
