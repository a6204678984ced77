"""Cuts whole texts into words and hashes words and word runs, many documents at a time.

All functions work on the raw UTF-8 bytes of an Arrow text column, so a task
handles its documents with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes that belong to words: anything but ASCII white space.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes that belong to words: letters, digits and everything beyond ASCII.
LETTERS = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_LOWER_CODES = _CODES[_FOLDED]


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base | 1, pow(base | 1, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * _PIECE)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers(_BASE)


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and where each text starts and ends; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its ``text`` exceeds ``limit`` bytes, so working memory follows neither batch nor row count."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


def spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    inside = kind[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every stretch ``data[start:end]``; stretches are in order and may overlap."""
    codes, out = _LOWER_CODES if lower else _CODES, np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, at + _PIECE)))
        until = int(ends[first:last].max())
        up, down = _POWERS.to(until - at + 1)
        sums = np.zeros(until - at + 1, np.uint64)
        np.cumsum(codes[data[at:until]] * up[: until - at], out=sums[1:])
        s = starts[first:last] - at
        out[first:last] = (sums[ends[first:last] - at] - sums[s]) * down[s]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def stretches(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position that has as many."""
    up, down = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def double(runs: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs of twice ``length`` items, from those of ``length`` items at every start."""
    if len(runs) <= length:
        return np.zeros(0, np.uint64)
    return mix(runs[:-length] * np.uint64(_BASE) + runs[length:])


def runs(items: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` consecutive items, one for every start that has as many after it."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += items[k : k + n]
    return mix(out)


def of_text(firsts: np.ndarray) -> np.ndarray:
    """For every word the number of its text, from the index of each text's first word."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def covered(starts: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    """Marks of the ``n`` positions that lie in a stretch of ``length`` from one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
