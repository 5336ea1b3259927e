"""Vectorised work on UTF-8 text: byte views of Arrow columns, words, word hashes and shingles.

Everything works on the bytes of many texts at once, so that a task spends its
time in NumPy and not in a loop over words.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: the space and the control characters 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking number for each byte; 0 for white space, so that it adds nothing to a word's hash."""
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[65:91] += np.uint64(32)
    return np.where(IS_SPACE, np.uint64(0), mix((byte + np.uint64(1)) * _ODD))


_FOLDED, _EXACT = _byte_codes(True), _byte_codes(False)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n (or more) powers of an odd number modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _ODD)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (with the end as the last entry). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, but one text at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
    pa.default_memory_pool().release_unused()  # the idle worker would keep it while its executor does other work


def runs(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where runs of bytes that are ``inside`` start; a run never crosses from one text into the next."""
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[at[at < len(data)]] = False
    return np.flatnonzero(inside & ~before)


def hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash for each stretch of bytes from one start to the next; bytes with the code 0 at its end add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return mix(np.add.reduceat(codes[data[first:]] * powers(int(place.max()) + 1)[place], starts - first))


def words(data: np.ndarray, at: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space: where each starts, its hash (A-Z as a-z), and each text's first word in these."""
    starts = runs(data, at, ~IS_SPACE[data])
    return starts, hashes(data, starts, _FOLDED if fold_case else _EXACT), np.searchsorted(starts, at)


def shingles(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's hashes start.

    A text with fewer words has one hash, of all its words; a text without words has none.
    """
    _, h, first = words(data, at)
    factor = mix(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    out_at = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    place = np.arange(out_at[-1]) + np.repeat(first[:-1] - out_at[:-1], n)
    total = np.zeros(len(place), np.uint64)
    for k in range(width):
        total += padded[place + k] * factor[k]
    for i in np.flatnonzero((count > 0) & (count < width)):
        own = h[first[i]:first[i + 1]]
        total[out_at[i]] = (own * factor[:len(own)]).sum() + np.uint64(len(own))
    return mix(total), out_at
