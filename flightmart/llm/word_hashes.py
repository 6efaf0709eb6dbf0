"""Hashes of words and five-word shingles, computed for whole Arrow columns with numpy.

Words are maximal runs of bytes other than blanks (0x20 and 0x09-0x0D); A-Z count as a-z.
A word's hash is a polynomial over its bytes, so one running sum over the column's
buffer yields the hashes of all words at once, without a Python loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in runs of about this many bytes, small enough for the processor's cache.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, _MASK, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACE = _rng.integers(1, _MASK, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_runs(offsets: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``run_bytes`` bytes; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of one run of texts, and where each text's words begin (with a final end)."""
    base = int(offsets[0])
    data = data[base : int(offsets[-1])]
    offsets = offsets - base
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_BLANK[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:n]
    ends[:-1] &= ~solid[1:] | cut[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(1 << max(20, int(n).bit_length()))
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:n], out=running[1:])
    return mix((running[stops] - running[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For runs of texts: the first text's index and each text's sorted distinct shingle hashes.

    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words has none.
    """
    data, offsets = text_buffers(texts)
    for first, last in text_runs(offsets):
        words, at = hash_words(data, offsets[first : last + 1])
        m = len(words) - SHINGLE_WORDS + 1
        rolled = np.zeros(max(m, 0), dtype=np.uint64)
        for k in range(SHINGLE_WORDS if m > 0 else 0):
            rolled += words[k : k + m] * _PLACE[k]
        rolled = mix(rolled)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
            elif b > a:
                short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], dtype=np.uint64)))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
        yield first, sets
