"""Removes byte passages that the corpus already holds, found with enhanced suffix arrays.

One suffix array over a large corpus would need many times the corpus' size. But
every window of the wanted length holds one 32-byte string whose hash is the least
in it, its anchor, and equal windows have equal anchors. So only the text around
anchors that occur twice or more is gathered, by anchor, and each part builds the
suffix array of what it got: the text from the anchor on is sorted, the common
prefixes of neighbours give the tree of intervals, and what stands before the
anchor shows how far each interval's repeat reaches to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardpulse.llm import lookup, words

_ANCHOR = 32
_PIECE = 1 << 16
#: Anchors at more places than this are compared window by window instead, so no part gathers one anchor's whole group.
HOT_ANCHOR = 4000


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: where it starts, its hash, the first and the last window."""
    inside = np.ones(len(data), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(start, end - length + 1) : end] = False
    reach, found = length - _ANCHOR + 1, [np.zeros((4, 0), np.uint64)]
    for at in range(0, len(data) - length + 1, _PIECE):
        piece = data[at : at + _PIECE + length - 1]
        hashes = words.stretches(piece, _ANCHOR)
        least = (hashes & ~np.uint64((1 << 18) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= reach:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < reach:
            least = np.minimum(least[: size - reach], least[reach - size :])
        anchor = (least & np.uint64((1 << 18) - 1)).astype(np.int64)
        starts = np.flatnonzero(inside[at : at + len(anchor)])
        if len(starts):
            anchor = anchor[starts]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
            last = starts[np.append(new[1:], len(starts)) - 1]
            found.append(np.stack([(anchor[new] + at).astype(np.uint64), hashes[anchor[new]], (starts[new] + at).astype(np.uint64), (last + at).astype(np.uint64)]))
    anchor, hashes, first, last = np.concatenate(found, axis=1)
    anchor, first, last = (x.astype(np.int64) for x in (anchor, first, last))
    hashes = words.mix(hashes)  # the least hashes are all low; parts own even ranges
    if len(anchor):  # join runs that the end of a piece has cut
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (first[1:] != last[:-1] + 1)]))
        anchor, hashes, first, last = anchor[new], hashes[new], first[new], last[np.append(new[1:], len(last)) - 1]
    return anchor, hashes, first, last


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted strings, children first: length of the common prefix, first string, one past the last.

    ``common[i]`` is what string ``i`` shares with the one before it; ``common[0]`` is ignored.
    """
    stack: list[tuple[int, int]] = []
    for i in range(1, len(common) + 1):
        shared, first = common[i] if i < len(common) else 0, i - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, first, i
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(common: list[int], before: list[int], reach: list[int], width: int, length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Repeats of ``length`` or more bytes that no common byte on either side extends, each with all who hold it.

    The strings are sorted by what follows their anchor. ``before`` has the
    ``width`` bytes ahead of each anchor, nearest first, as a number, and ``reach``
    how many of them count. Yields the bytes before and from the anchor, and the holders.
    """
    child = list(range(len(common)))
    for depth, first, last in intervals(common):
        members = sorted(range(first, last), key=lambda i: (before[i], reach[i]))
        shared = [0]
        for a, b in zip(members, members[1:]):
            same = width - ((before[a] ^ before[b]).bit_length() + 7) // 8
            shared.append(min(same, reach[a], reach[b]))
        if depth >= length:
            yield 0, depth, members
        for ahead, i, j in intervals(shared):
            if ahead + depth >= length and len({child[m] for m in members[i:j]}) > 1:
                yield ahead, depth, members[i:j]
        child[first:last] = [first] * (last - first)


def _repeats_of_part(tables: list[dict], length: int) -> list[np.ndarray]:
    """For each block's strings, rows of (string, start, end): the stretches that occur earlier in the corpus."""
    width, sizes = length - _ANCHOR, [len(t["doc"]) for t in tables]
    doc, pos, left, size = (np.concatenate([t[k] for t in tables]) for k in ("doc", "pos", "left", "size"))
    text = np.frombuffer(b"".join(t["text"] for t in tables), np.uint8)
    start, n = np.concatenate([[0], np.cumsum(size)[:-1]]), len(doc)
    right = size - left
    both = np.zeros((n, length + width), np.uint8)
    for a in range(0, n, 10_000):
        rows = slice(a, a + 10_000)
        for columns, origin, step, many in ((slice(0, length), start + left, 1, right), (slice(length, None), start + left - 1, -1, left)):
            k = np.arange(both[0, columns].size)
            at = np.clip(origin[rows, None] + step * k, 0, len(text) - 1)
            both[rows, columns] = np.where(k < many[rows, None], text[at], 0)
    order = np.argsort(size, kind="stable")
    order = order[np.argsort(both[order].view(f"S{length + width}").ravel(), kind="stable")]
    both, left, right = both[order], left[order], right[order]
    differs = both[1:] != both[:-1]
    new = np.concatenate([[True], differs.any(axis=1) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    firsts = np.flatnonzero(new)
    place = np.empty(n, np.int64)
    place[np.lexsort((pos, doc))] = np.arange(n)
    place = place[order]
    least = np.minimum.reduceat(place, firsts)
    again = place != np.repeat(least, np.diff(np.append(firsts, n)))
    found = [np.stack([order[again], np.zeros(again.sum(), np.int64), size[order[again]]], axis=1)]
    holder = np.empty(n, np.int64)
    holder[place] = order
    # one string of each kind is left; neighbours share as many bytes as are equal and count in both
    ahead = differs[firsts[1:] - 1, :length]
    common = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    common = np.concatenate([[0], np.minimum(common, np.minimum(right[firsts[1:]], right[firsts[:-1]]))])
    group = np.flatnonzero(common < _ANCHOR)
    ends = np.append(group[1:], len(firsts))
    more = []
    for a, b in zip(group[ends - group > 1].tolist(), ends[ends - group > 1].tolist()):
        rows = firsts[a:b]
        before = [int.from_bytes(x.tobytes(), "big") for x in both[rows, length:]]
        for ahead_, depth, members in maximal_repeats(common[a:b].tolist(), before, left[rows].tolist(), width, length):
            earliest = min(members, key=lambda m: least[a + m])
            for m in members:
                if m != earliest:
                    s = holder[least[a + m]]
                    more.append((s, left[rows[m]] - ahead_, left[rows[m]] + depth))
    if more:
        found.append(np.array(more, np.int64))
    found = np.concatenate(found)
    found = found[np.argsort(found[:, 0], kind="stable")]
    bounds = np.cumsum([0, *sizes])
    cuts = np.searchsorted(found[:, 0], bounds)
    return [found[a:b] - [[low, 0, 0]] for a, b, low in zip(cuts[:-1], cuts[1:], bounds)]


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and an earlier byte;
    matches lie within one document, may overlap, and are judged on the input.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (start and end of each maximal removed run) and
    ``kept``, the remaining bytes, which may split a character. A NULL text counts
    as empty, a document with a NULL id as the last; rows with equal ids are
    ordered by text; an empty table gives an empty result.
    """
    if length < _ANCHOR + 8:
        raise ValueError(f"length must be {_ANCHOR + 8} or more")
    blocks, parts = lookup.text_blocks(docs)

    def read(table: pa.Table) -> tuple:
        table, ids = lookup.in_order(table)
        data, offsets = words.flat(table["text"])
        return table, ids, data, offsets, anchored_runs(data, offsets, length)

    def ask_anchors(block: int, table: pa.Table, _: None) -> pa.Table:
        keys, count = np.unique(read(table)[4][1], return_counts=True)
        return lookup.question(block, parts, keys, count.astype(np.uint32), 6)

    def frequency(keys: np.ndarray, count: np.ndarray, sender: np.ndarray) -> np.ndarray:
        total = lookup.total(keys, count)
        return (total > 1).astype(np.uint8) + (total > HOT_ANCHOR)

    def repeated_strings(data: np.ndarray, runs: tuple, found: np.ndarray) -> tuple:
        """Runs by their text: order, first of each distinct text, and the windows of anchors that are everywhere."""
        anchor, hashes, first, last = runs
        _, which = np.unique(hashes, return_inverse=True)
        kind = found[which] if len(found) else np.zeros(0, np.uint8)
        runs = np.flatnonzero(kind == 1)
        text = words.hashes(data, first[runs], last[runs] + length)
        order = np.lexsort((runs, text, anchor[runs] - first[runs], hashes[runs]))
        runs, text = runs[order], text[order]
        new = np.ones(len(runs), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[runs[1:]] != hashes[runs[:-1]]) | (np.diff(anchor[runs] - first[runs]) != 0)
        hot = np.flatnonzero(kind == 2)
        many = last[hot] - first[hot] + 1
        windows = np.repeat(first[hot] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return runs, new, windows, words.hashes(data, windows, windows + length)

    def ask_strings(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, ids, data, offsets, runs = read(table)
        strings, new, windows, hashed = repeated_strings(data, runs, lookup.answer(answers, np.uint8)[1])
        anchor, hashes, first, last = (x[strings[new]] for x in runs)
        doc = np.searchsorted(offsets, first, "right") - 1
        columns = {"doc": ids[doc], "pos": first - offsets[doc], "left": anchor - first, "size": last + length - first}
        owner = lookup.owner(hashes, parts)
        cuts = np.searchsorted(owner, np.arange(parts + 1))
        raw, rows = data.tobytes(), []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[p], cuts[p + 1])
            text = b"".join([raw[a:b] for a, b in zip(first[own].tolist(), (last[own] + length).tolist())])
            rows.append((block, p, np.stack([c[own] for c in columns.values()]).astype(np.int64).tobytes(), text))
        keys, at = np.unique(hashed, return_index=True)
        hot = lookup.question(block, parts, keys, ids[np.searchsorted(offsets, windows[at], "right") - 1])
        hot = hot.set_column(1, "part", pa.array(hot["part"].to_numpy() + parts, pa.int32()))
        return pa.concat_tables([lookup.table(rows), hot])

    def of_part(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() >= parts:
            return lookup.merged(table, lookup.earliest, np.int64)
        rows = table.to_pylist()
        given = [dict(zip(("doc", "pos", "left", "size"), np.frombuffer(r["keys"], np.int64).reshape(4, -1)), text=r["data"]) for r in rows]
        found = _repeats_of_part(given, length)
        return lookup.table([(r["block"], r["part"], None, len(g["doc"]).to_bytes(8, "little") + f.tobytes()) for r, g, f in zip(rows, given, found)])

    def cut(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids, data, offsets, runs = read(table)
        kinds = np.array(answers["part"].to_pylist(), np.int64) if len(answers) else np.zeros(0, np.int64)
        anchors, strings_, hot = (answers.filter(pa.array(m)) for m in (kinds < 0, (kinds >= 0) & (kinds < parts), kinds >= parts))
        anchors = anchors.set_column(1, "part", pa.array(-1 - anchors["part"].to_numpy(), pa.int32()))
        strings, new, windows, hashed = repeated_strings(data, runs, lookup.answer(anchors, np.uint8)[1])
        first, last = runs[2][strings], runs[3][strings]
        opens, closes, base = [first[~new]], [last[~new] + length], 0
        for row in sorted(strings_.to_pylist(), key=lambda r: r["part"]):
            which, start, end = np.frombuffer(row["data"], np.int64, offset=8).reshape(-1, 3).T
            opens.append(first[new][which + base] + start)
            closes.append(first[new][which + base] + end)
            base += int.from_bytes(row["data"][:8], "little")
        _, at = np.unique(hashed, return_index=True)
        again = np.ones(len(windows), bool)
        again[at[lookup.answer(hot, np.uint8)[1] > 0]] = False
        opens, closes = np.concatenate([*opens, windows[again]]), np.concatenate([*closes, windows[again] + length])
        gone, removed, kept = words.covered(opens, closes - opens, len(data)), [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = gone[a:b]
            if own.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).view(np.int8))).reshape(-1, 2)
                removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
                kept.append(data[a:b][~own].tobytes())
            else:
                removed.append([])
                kept.append(data[a:b].tobytes())
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.binary())})

    anchors = lookup.settle(lookup.ask(blocks, ask_anchors), frequency, np.uint32, 6)
    strings = lookup.ask(blocks, ask_strings, anchors).groupBy("part").applyInArrow(of_part, lookup.ROWS)
    both = strings.union(anchors.selectExpr("block", "-1 - part", "keys", "data"))
    return lookup.ask(blocks, cut, both, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
