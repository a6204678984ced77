"""Removes word passages that the corpus already holds, found by doubling the window length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from itertools import compress
from pyspark.sql import DataFrame

from cardpulse.llm import lookup, words

#: Bytes of a key while windows are only being sifted; equal beginnings cost a wasted look, no result.
_SIFTING = 6


def window_lengths(length: int) -> list[int]:
    """The lengths to go through: halves of ``length`` while they are whole and over four words."""
    lengths = [length]
    while lengths[0] % 2 == 0 and lengths[0] > 8:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def remove_repeated_windows(docs: DataFrame, length: int = 20) -> DataFrame:
    """Drop every word that lies in a window of ``length`` words which also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and an earlier word.
    Windows are compared level by level. Short windows come first, and only where
    two neighbouring ones both repeat can the window of twice their length repeat,
    so each level passes on few candidates; none are left where text is unique.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space.
    A NULL text has no words and gives an empty ``kept``; a document with a NULL id
    counts as the last; rows with equal ids are ordered by text; an empty table
    gives an empty result.
    """
    blocks, parts = lookup.text_blocks(docs)
    lengths = window_lengths(length)

    def hashed(table: pa.Table) -> tuple:
        table, ids = lookup.in_order(table)
        data, offsets = words.flat(table["text"])
        starts, ends, firsts = words.spans(data, offsets)
        levels = [words.runs(words.hashes(data, starts, ends), lengths[0])]
        for n in lengths[:-1]:
            levels.append(words.double(levels[-1], n))
        return table, ids, data, offsets, firsts, levels

    def candidates(level: int, firsts: np.ndarray, levels: list, state: bytes | None, found: np.ndarray) -> np.ndarray:
        """Starts of this level's windows that may repeat."""
        n = len(levels[level])
        if level == 0:
            doc = words.of_text(firsts)
            return np.flatnonzero(doc[: n] == doc[len(doc) - n :]) if n else np.zeros(0, np.int64)
        before = np.unpackbits(np.frombuffer(state, np.uint8)).nonzero()[0]
        _, which = np.unique(levels[level - 1][before], return_inverse=True)
        repeats = np.zeros(len(levels[level - 1]) + 1, bool)
        repeats[before[found[which] > 0]] = True
        starts = np.flatnonzero(repeats)
        half = lengths[level - 1]
        starts = starts[starts < n]
        return starts[repeats[starts + half]] if len(starts) else starts

    def ask_level(level: int):
        def of_block(block: int, table: pa.Table, answers: pa.Table | None) -> pa.Table:
            _, ids, _, _, firsts, levels = hashed(table)
            state, found = lookup.answer(answers, np.uint8) if answers is not None else (None, None)
            at = candidates(level, firsts, levels, state, found)
            if level:  # both halves lie in one document each; so must the whole
                doc = words.of_text(firsts)
                at = at[doc[at] == doc[at + lengths[level] - 1]]
            keys, first, count = np.unique(levels[level][at], return_index=True, return_counts=True)
            marks = np.zeros(len(levels[level]), bool)
            marks[at] = True
            last = level == len(lengths) - 1
            values = ids[words.of_text(firsts)[at[first]]] if last else (count > 1).astype(np.uint8)
            return lookup.question(block, parts, keys, values, 8 if last else _SIFTING, np.packbits(marks).tobytes())

        return of_block

    def cut(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, _, data, offsets, firsts, levels = hashed(table)
        state, first_here = lookup.answer(answers, np.uint8)
        at = np.unpackbits(np.frombuffer(state or b"", np.uint8)).nonzero()[0]
        _, first, which = np.unique(levels[-1][at], return_index=True, return_inverse=True)
        again = np.ones(len(at), bool)
        again[first[first_here > 0]] = False
        gone = words.covered(at[again], length, firsts[-1])
        sums = np.concatenate([[0], np.cumsum(gone)])
        raw, kept = data.tobytes(), []
        for d in range(len(table)):
            own = raw[offsets[d] : offsets[d + 1]].split()
            a, b = firsts[d], firsts[d + 1]
            kept.append(b" ".join(compress(own, ~gone[a:b]) if sums[b] > sums[a] else own))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": np.diff(firsts).astype(np.int64),
                "n_removed": (sums[firsts[1:]] - sums[firsts[:-1]]).astype(np.int64),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    answers = None
    for level in range(len(lengths)):
        last = level == len(lengths) - 1
        answers = lookup.settle(
            lookup.ask(blocks, ask_level(level), answers),
            lookup.earliest if last else lookup.repeated,
            np.int64 if last else np.uint8,
            8 if last else _SIFTING,
        )
    return lookup.ask(blocks, cut, answers, "doc_id long, n_words long, n_removed long, kept string")
