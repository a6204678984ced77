"""Finds benchmark passages in documents with a prefix-filtered set join.

A window of benchmark words can only occur where its rarest shingle does. So one
pass counts the benchmark's shingles over all documents, each window is filed
under its rarest one, and a second pass looks up every document shingle in that
file. A hit fixes where the window would have to start; if it fits there, its
words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import words

_SHINGLE = 3
#: Benchmark text that is sent to all tasks at once; a larger benchmark takes several passes.
INDEX_BYTES = 16 << 20
_HITS = "doc_id long, n_words long, hits array<struct<start: long, end: long>>, items array<string>"


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.flat(texts)
    starts, ends, firsts = words.spans(data, offsets, words.LETTERS)
    return words.hashes(data, starts, ends, lower=True), firsts


def _windows(items: pa.Table, length: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By window length: item number and word hashes of every window, and the length of its shingles."""
    hashed, firsts = _hashed(items["text"])
    found: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        if b > a:
            size = min(length, b - a)
            view = np.lib.stride_tricks.sliding_window_view(hashed[a:b], size)
            found.setdefault(size, []).append((np.full(len(view), item), view))
    return {size: tuple(np.concatenate(x) for x in zip(*parts)) for size, parts in found.items()}


def _shingles(window_words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of each window, a row for each."""
    size = min(_SHINGLE, window_words.shape[1])
    n = window_words.shape[1] - size + 1
    return np.stack([words.runs(window_words[:, k : k + size].ravel(), size)[::size] for k in range(n)], axis=1)


def _count(sizes: dict[int, np.ndarray]) -> Callable:
    """Counts how often each of the sorted shingles occurs, for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in sizes.items()}
        for batch in batches:
            for piece in words.pieces(batch):
                hashed, _ = _hashed(piece["text"])
                for size, keys in sizes.items():
                    found = words.runs(hashed, size)
                    at = np.searchsorted(keys, found)
                    at = at[keys[np.minimum(at, len(keys) - 1)] == found]
                    totals[size] += np.bincount(at, minlength=len(keys))
        for size, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"size": pa.array(np.full(len(used), size), pa.int32()), "key": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    return run


def _index(docs: DataFrame, items: pa.Table, length: int) -> list[tuple]:
    """For each window length: prefix shingles in order, their place in the window, the windows and their items."""
    windows = _windows(items, length)
    shingles = {size: _shingles(own) for size, (_, own) in windows.items()}
    keys: dict[int, np.ndarray] = {}
    for size, own in shingles.items():
        width = min(_SHINGLE, size)
        keys[width] = np.union1d(keys.get(width, np.zeros(0, np.uint64)), own)
    if not keys:
        return []
    counted = docs.mapInArrow(_count(keys), "size int, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n")).toArrow()
    counts = {width: np.zeros(len(own), np.int64) for width, own in keys.items()}
    for width, total in counts.items():
        rows = counted.filter(pc.equal(counted["size"], width))
        total[rows["key"].to_numpy()] = rows["n"].to_numpy()
    index = []
    for size, (item, own) in windows.items():
        width = min(_SHINGLE, size)
        seen = counts[width][np.searchsorted(keys[width], shingles[size])]
        rarest = seen.argmin(axis=1)
        possible = seen.min(axis=1) > 0
        prefix = shingles[size][np.arange(len(own)), rarest]
        order = np.argsort(prefix, kind="stable")
        order = order[possible[order]]
        if len(order):
            index.append((width, size, prefix[order], rarest[order], own[order], item[order]))
    return index


def _search(index: list[tuple], names: list[str], last: bool) -> Callable:
    """Adds what one pass finds to the hits of earlier passes, for ``mapInArrow``; the last pass drops the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                found = _find(piece, index, names)
                yield found if last else found.append_column("text", piece["text"])

    return run


def _find(piece: pa.RecordBatch, index: list[tuple], names: list[str]) -> pa.RecordBatch:
    hashed, firsts = _hashed(piece["text"])
    doc = words.of_text(firsts)
    starts, lengths, items = ([np.zeros(0, np.int64)] for _ in range(3))
    for width, size, prefix, place, own, item in index:
        shingles = words.runs(hashed, width)
        low = np.searchsorted(prefix, shingles)
        at = np.flatnonzero(prefix[np.minimum(low, len(prefix) - 1)] == shingles)
        low, many = low[at], np.searchsorted(prefix, shingles[at], "right") - low[at]
        window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        start = np.repeat(at, many) - place[window]
        fits = (start >= 0) & (start + size <= len(hashed))
        window, start = window[fits], start[fits]
        same = doc[start] == doc[start + size - 1] if len(start) else fits[:0]
        for k in range(size):
            window, start = window[same], start[same]
            same = hashed[start + k] == own[window, k]
        window, start = window[same], start[same]
        starts.append(start)
        lengths.append(np.full(len(start), size))
        items.append(item[window])
    found = [[] for _ in range(len(piece))]
    if "hits" in piece.schema.names:
        before = piece["hits"]
        start, end = (before.flatten().field(k).to_numpy() for k in range(2))
        starts.append(start + np.repeat(firsts[:-1], before.value_lengths().to_numpy()))
        lengths.append(end - start)
        found = piece["items"].to_pylist()
    in_earlier = sum(len(x) for x in starts[len(index) + 1 :])
    starts, lengths, items = (np.concatenate(x) for x in (starts, lengths, items))
    hits = [[] for _ in range(len(piece))]
    if len(starts):
        gone = words.covered(starts, lengths, len(hashed))
        for d in np.unique(doc[starts]).tolist():
            own = np.concatenate([[False], gone[firsts[d] : firsts[d + 1]], [False]]).view(np.int8)
            hits[d] = [{"start": a, "end": b} for a, b in np.flatnonzero(np.diff(own)).reshape(-1, 2).tolist()]
        new = starts[: len(starts) - in_earlier]
        for d, i in np.unique(np.stack([doc[new], items], axis=1), axis=0).tolist():
            found[d].append(names[i])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "n_words": pa.array(np.diff(firsts), pa.int64()),
            "hits": pa.array(hits, spans),
            "items": pa.array([sorted(set(x)) for x in found], pa.list_(pa.string())),
        }
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Words of each document that lie in an occurrence of ``length`` consecutive benchmark words.

    An item with fewer words, but not none, must occur as a whole. Words are runs
    of letters and digits (anything beyond ASCII counts as a letter), A-Z in lower case.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``hits`` (first word and end of each run of hit words) and ``items`` (ids of the
    items found, sorted as strings). A NULL text has no words; an item without an
    id is listed as an empty string; rows with equal ids are kept, and found items
    named once. Either table may be empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    passes = max(1, math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / INDEX_BYTES))
    for k in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        last = k == passes - 1
        search = _search(_index(docs.select("doc_id", "text"), items, length), items["item_id"].to_pylist(), last)
        docs = docs.mapInArrow(search, _HITS if last else _HITS + ", text string")
    return docs
