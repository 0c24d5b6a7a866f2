"""Vectorised word hashing over Arrow text columns.

A slice of documents is hashed as one byte array: no Python loop runs per word.
Words are maximal runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value per lower-cased byte, and which bytes separate words."""
    values = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    return values, space


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        size = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]))
                      for x in (_BASE, inverse)]
    return _POWERS[0], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes; a longer text stands alone."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_hashes(body: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words per text."""
    values, space = _byte_tables()
    n = len(body)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    inside = ~space[body]
    fresh = np.zeros(n + 1, bool)
    fresh[starts] = True
    before = np.concatenate([[False], inside[:-1]])
    first = np.flatnonzero(inside & (~before | fresh[:-1]))
    after = np.concatenate([inside[1:], [False]])
    last = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    up, down = _powers(n + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(values[body] * up[:n])])
    return mix((total[last] - total[first]) * down[first]), np.diff(np.searchsorted(first, starts))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one
    run, and a text without words has none."""
    if not len(words):
        return words
    k = min(width, len(words))
    n = len(words) - k + 1
    out = words[:n] * _ODD[0]
    for i in range(1, k):
        out = out + words[i:i + n] * _ODD[i % len(_ODD)] + np.uint64(i)
    return np.unique(mix(out))


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every text."""
    body, starts = text_bytes(column)
    for i, j in slices(starts):
        hashes, counts = word_hashes(body[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
        ends = np.cumsum(counts)
        for a, b in zip(ends - counts, ends, strict=True):
            yield shingles(hashes[a:b], width)


def rolling_digests(body: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each byte span, from one running sum."""
    if not len(ends):
        return np.zeros(0, np.uint64)
    values, _ = _byte_tables()
    up, down = _powers(len(body) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(values[body] * up[:len(body)])])
    return (total[ends] - total[begins]) * down[begins] + (ends - begins).astype(np.uint64)
