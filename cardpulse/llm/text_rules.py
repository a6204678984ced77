"""Counts what quality rules ask about a text: words, symbols, repeated lines and passages, letter cases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import words

_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits", "n_distinct")
_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _bytes(text: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


_SYMBOLS, _MARKS, _DIGITS = _bytes(b"#*$%&|<>"), _bytes(b"!?;:\"'()[]{}=+~^_/\\@"), _bytes(b"0123456789")
_UPPER, _NOT_BREAK = _bytes(bytes(range(65, 91))), ~_bytes(b"\n")


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of hashes: whether each was there before, and whether it occurs twice or more."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(keys), bool)
    before[first] = False
    return before, count[which] > 1


def _in_text(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return words.mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def count_piece(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every text of a column."""
    data, offsets = words.flat(texts)
    starts, ends, firsts = words.spans(data, offsets)
    doc = words.of_text(firsts)

    def by_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])

    letters = (data & 0xC0) != 0x80
    hashed = words.hashes(data, starts, ends)
    windows = words.runs(hashed, _WINDOW)
    whole = np.flatnonzero(doc[: len(windows)] == doc[_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, twice = _again(_in_text(windows[whole], doc[whole]))
    # lines with a word, from the first byte to the line's end, so that equal lines have equal hashes
    line_starts, line_ends, line_firsts = words.spans(data, offsets, _NOT_BREAK)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_doc = line_starts[filled], line_ends[filled], words.of_text(line_firsts)[filled]
    before, _ = _again(_in_text(words.hashes(data, line_starts, line_ends), line_doc))
    repeated, _ = _again(_in_text(hashed, doc))
    n = len(offsets) - 1
    return {
        "n_words": np.diff(firsts),
        "word_chars": by_text(words.SPACED[data] & letters, offsets),
        "n_symbols": by_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_doc[before], minlength=n),
        "n_repeat_words": by_text(words.covered(whole[twice], _WINDOW, len(hashed)), firsts),
        "n_lines": np.bincount(line_doc, minlength=n),
        "n_upper": by_text(_UPPER[data], offsets),
        "n_marks": by_text(_MARKS[data], offsets),
        "n_digits": by_text(_DIGITS[data], offsets),
        "n_distinct": np.bincount(doc[~repeated], minlength=n),
    }


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``count_texts`` within a task, for functions that go on with the counts."""
    for batch in batches:
        for piece in words.pieces(batch):
            counts = count_piece(piece["text"])
            yield pa.record_batch({"doc_id": piece["doc_id"], **{c: pa.array(counts[c].astype(np.int64)) for c in COUNTS}})


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text; a NULL text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count_batches, _SCHEMA)


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row for each text with numbers that compare texts of different length."""
    c = {name: np.asarray(x, float) for name, x in counts.items()}
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / n,
            c["n_symbols"] / chars,
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_repeat_words"] / n,
            c["n_upper"] / chars,
            c["n_marks"] / chars,
            c["n_digits"] / chars,
            np.log(np.maximum(c["n_distinct"], 1) / n ** 0.85),
        ],
        axis=1,
    )


def sample(rows: DataFrame, many: int) -> dict[str, np.ndarray]:
    """``many`` rows at most, the same ones in every run, for fitting on the driver."""
    return {name: x.to_numpy(zero_copy_only=False) for name, x in zip(rows.columns, rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(many).toArrow().columns)}
