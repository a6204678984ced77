"""Finds passages that repeat back to back, such as a menu pasted five times in a row.

A run is a stretch of words in which every word equals the one ``period`` words
before. Any run of at least two periods covers two neighbouring points of the grid
0, period, 2 * period, ..., so asking how far the texts from both points agree, to
the right and to the left, finds all runs of a period. All grids together have
about ``n log n`` points for ``n`` words.

How far two places agree is answered from a sorted sample of suffixes. Suffixes
start only at positions whose remainder is in a difference cover, so from any two
places the same few steps lead to two sampled ones. Those words are compared one by
one; a sparse table of minima over the sorted sample answers for everything after.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import words

#: Every remainder modulo 13 is a difference of two of these four.
_MODULUS, _COVER = 13, np.array([0, 1, 3, 9])
#: Text and grid points that a task works on at a time.
_PIECE_BYTES, _POINTS = 2 << 20, 1 << 20
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"


def _steps_to_cover() -> np.ndarray:
    """For two remainders, after how many steps both are in the cover."""
    inside = np.isin(np.arange(_MODULUS), _COVER)
    i, j, k = np.ogrid[:_MODULUS, :_MODULUS, :_MODULUS]
    return (inside[(i + k) % _MODULUS] & inside[(j + k) % _MODULUS]).argmax(axis=2)


_STEPS = _steps_to_cover()


class Agreement:
    """Tells how many items from two positions on are equal; ``items`` must hold no equal ones where a text ends."""

    def __init__(self, items: np.ndarray, text: np.ndarray):
        self.items = items
        sizes = (len(items) - _COVER + _MODULUS - 1) // _MODULUS
        self.offset = np.zeros(_MODULUS, np.int64)
        self.offset[_COVER] = np.cumsum(sizes) - sizes
        at = np.concatenate([np.arange(r, len(items), _MODULUS) for r in _COVER])
        padded = np.concatenate([items, np.full(_MODULUS, -1)]).astype(np.uint64)
        blocks = text[at].astype(np.uint64)  # only places in one text are ever compared
        for k in range(_MODULUS):
            blocks = words.mix(blocks + padded[at + k] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
        self._sort(blocks)

    def _sort(self, blocks: np.ndarray) -> None:
        """Rank the sampled suffixes by doubling, and keep how many blocks neighbours share."""
        n = len(blocks)
        ranks = [np.unique(blocks, return_inverse=True)[1]]
        while ranks[-1].max(initial=0) < n - 1:
            after = np.zeros(n, np.int64)
            step = 1 << (len(ranks) - 1)
            after[: max(n - step, 0)] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < n)
            same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            for place in (a, b, shared):
                place[same] += 1 << level
        self.minima = [shared]

    def _shared_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The least number of shared blocks between the ranks of two sampled suffixes."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        while len(self.minima) <= level.max(initial=0):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            out[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
        return out

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal items from ``i`` and ``j`` on, counted one by one up to ``most``."""
        n = np.zeros(len(i), np.int64)
        on = np.flatnonzero(most > 0)
        while len(on):
            on = on[self.items[i[on] + n[on]] == self.items[j[on] + n[on]]]
            n[on] += 1
            on = on[n[on] < most[on]]
        return n

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = _STEPS[i % _MODULUS, j % _MODULUS]
        n = self._compare(i, j, steps)
        on = np.flatnonzero(n == steps)
        if len(on):
            a, b = i[on] + steps[on], j[on] + steps[on]
            slots = (self.offset[x % _MODULUS] + x // _MODULUS for x in (a, b))
            more = self._shared_blocks(*slots) * _MODULUS
            n[on] += more + self._compare(a + more, b + more, np.full(len(on), _MODULUS))
        return n


def _grids(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All grid points of all periods of texts with ``sizes`` words: text, position and period, some at a time."""
    text = np.repeat(np.arange(len(sizes)), sizes // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes // 2) - sizes // 2, sizes // 2) + 1
    ends = np.cumsum((sizes[text] - 1) // period)
    first = done = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, done + _POINTS, "right")))
        counts = np.diff(ends[first:last], prepend=done)
        of = np.repeat(np.arange(first, last), counts)
        nth = np.arange(done, ends[last - 1]) - np.repeat(ends[first:last] - counts, counts)
        yield text[of], nth * period[of], period[of]
        first, done = last, int(ends[last - 1])


def runs_of(items: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, by text, start and period.

    ``items`` are the word numbers of all texts, ``firsts`` where each text starts (and the end).
    """
    sizes = np.diff(firsts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # a number of its own before, between and after the texts ends every agreement
    walls = np.arange(len(sizes) + 1)
    n = len(items) + len(walls)
    is_wall = np.zeros(n, bool)
    is_wall[firsts + walls] = True
    row, of = np.empty(n, np.int64), np.empty(n, np.int64)
    row[is_wall], of[is_wall] = walls, walls
    row[~is_wall], of[~is_wall] = items + len(walls), text
    begins = firsts[:-1] + walls[1:]

    ahead = back = None
    found = np.zeros((0, 4), np.int64)
    for t, at, period in _grids(np.where(sizes < least, 0, sizes)):
        i = begins[t] + at
        same = np.flatnonzero(row[i] == row[i + period])
        if not len(same):
            continue
        if ahead is None:
            ahead, back = Agreement(row, of), Agreement(row[::-1], of[::-1])
        t, i, period = t[same], i[same], period[same]
        right = ahead(i, i + period)
        left = back(n - i, n - i - period)
        length = left + period + right
        long = length >= np.maximum(least, 2 * period)
        new = np.stack([t, i - left - begins[t], length, period], axis=1)[long]
        # a stretch with several periods counts with its least
        found = np.concatenate([found, new])
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.r_[True, (found[1:, :3] != found[:-1, :3]).any(axis=1)][: len(found)]]
    return tuple(found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))].T)


def _collapsed(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    data, offsets = words.flat(batch["text"])
    starts, ends, firsts = words.spans(data, offsets)
    _, items = np.unique(words.hashes(data, starts, ends), return_inverse=True)
    text, start, length, period = runs_of(items, firsts, least)
    gone = words.covered(firsts[text] + start + period, length - period, len(items))
    raw, kept = data.tobytes(), []
    for d in range(len(batch)):
        own = raw[offsets[d] : offsets[d + 1]].split()
        kept.append(b" ".join(compress(own, ~gone[firsts[d] : firsts[d + 1]])))
    run = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32()), run)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_words": pa.array(np.diff(firsts), pa.int64()), "runs": lists, "kept": pa.array(kept, pa.binary()).cast(pa.string())}
    )


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find all passages that repeat back to back, and keep the first turn of each.

    A run has at least ``least`` words and two periods, and no neighbouring word
    continues it. Its period is the smallest possible. Runs may overlap; a word goes
    if any run holds it after that run's first period.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_words``, ``runs`` (start, length and period in words, by start and period)
    and ``kept``, the remaining words joined by one space. A NULL text has no words,
    no runs and an empty ``kept``. Each row is judged by itself, so NULL and
    repeated ids give a row each; an empty table gives an empty result.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch, _PIECE_BYTES):
                yield _collapsed(piece, least)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, _SCHEMA)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: its number of runs, the longest one, and checksums of all runs and of what is kept.

    Of equally long runs the first counts, then that with the smaller period. Without runs these columns are NULL.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = (best[c] for c in ("length", "col2", "col3"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(F.lit(1000) * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    )
