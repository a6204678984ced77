"""Asks about very many keys of a corpus at once, without a row for each key.

Some questions need every word run of every document compared with all others,
such as "does this run occur elsewhere?". A row per run would cost far more to
move than the texts. Here documents are dealt into blocks that fit a task. A block
sends its distinct keys, sorted and packed into a few large rows, to the parts
that own the key ranges. A part merges what all blocks sent and returns one small
value per key in the same order, so keys never travel back. However frequent a
key is, each block sends it once; no part depends on how often it occurs.

``text_blocks`` makes the blocks, ``ask`` runs a function on each block (together
with the answers of an earlier round, if given), and ``settle`` merges by part.
Every step is a plain grouped DataFrame operation, so Spark repeats lost tasks,
and the shuffle of the texts is shared by all rounds of a query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text that one task handles at a time; raise it with the executors' memory.
BLOCK_BYTES = 8 << 20
#: A block takes a few seconds.
STALLED_SECONDS = 90
_LAST_ID = (1 << 63) - 1
ROWS = "block int, part int, keys binary, data binary"
_ROWS_ARROW = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("data", pa.binary())])


def repeat_stalled_tasks(spark: SparkSession) -> None:
    """Let Spark end a Python worker that has read and written nothing for long, and repeat its task.

    Now and then a worker and its executor wait for each other without an end. A
    timeout that the session sets itself stays.
    """
    name = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
    if spark.conf.get(name).rstrip("ms") == "0":
        spark.conf.set(name, f"{STALLED_SECONDS}s")
        spark.conf.set("spark.sql.execution.pyspark.udf.killOnIdleTimeout", True)


def text_blocks(docs: DataFrame, *more: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, doc_id, text, more...) with about ``block_bytes`` of text in a block, and the number of blocks."""
    spark = docs.sparkSession
    repeat_stalled_tasks(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(math.ceil(total / block_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = F.col("doc_id").cast("long")
    return docs.select(F.pmod(F.xxhash64(ids), F.lit(count)).cast("int").alias("block"), ids.alias("doc_id"), "text", *more), count


def in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The block's documents by id, repeated ids by text, and the ids; a NULL id counts as the last."""
    table = table.drop_columns("block")
    table = table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))
    return table, table["doc_id"].fill_null(_LAST_ID).to_numpy()


def pack(keys: np.ndarray, width: int = 8) -> bytes:
    """The first ``width`` bytes of sorted keys, place by place: the leading ones then compress to almost nothing."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(">u8").ravel().astype(np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers place by place, so that the leading zeros of small ones cost nothing when compressed."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def expand(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _ROWS_ARROW)], schema=_ROWS_ARROW)


def owner(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key; parts own equal ranges, so sorted keys stay in order."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def question(block: int, parts: int, keys: np.ndarray, values: np.ndarray, width: int = 8, state: bytes | None = None) -> pa.Table:
    """Rows that carry a block's sorted distinct keys, with a value each, to their parts.

    ``state`` comes back to the block as it is, ahead of the answers.
    """
    cuts = np.searchsorted(owner(keys, parts), np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    rows = [(block, int(p), pack(keys[cuts[p] : cuts[p + 1]], width), squeeze(values[cuts[p] : cuts[p + 1]])) for p in used]
    if state is not None:
        rows.append((block, block % parts, None, state))
    return table(rows)


def answer(table: pa.Table, dtype: type) -> tuple[bytes | None, np.ndarray]:
    """The state that a block sent along, and one value for each of its keys, in their order."""
    rows = sorted(zip(table["part"].to_pylist(), table["data"].to_pylist()), key=lambda r: r[0])
    state = rows.pop(0)[1] if rows and rows[0][0] < 0 else None
    return state, np.concatenate([np.zeros(0, dtype), *(expand(d, dtype) for _, d in rows)])


def ask(blocks: DataFrame, of_block: Callable, answers: DataFrame | None = None, schema: str = ROWS) -> DataFrame:
    """Run ``of_block(block, documents, answers)`` on every block; ``answers`` is None in the first round."""
    if answers is None:
        return blocks.groupBy("block").applyInArrow(lambda key, docs: of_block(key[0].as_py(), docs, None), schema)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda key, docs, found: of_block(key[0].as_py(), docs, found), schema
    )


def merged(asked: pa.Table, merge: Callable, dtype: type, width: int = 8) -> pa.Table:
    """A part's answers: ``merge(keys, values, sender)`` gets what all blocks sent and returns a value for each key."""
    rows = list(zip(*(asked[c].to_pylist() for c in ("block", "part", "keys", "data"))))
    out = [(block, -1, None, data) for block, _, keys, data in rows if keys is None]
    if rows := [r for r in rows if r[2] is not None]:
        keys = [unpack(r[2], width) for r in rows]
        sizes = [len(k) for k in keys]
        values = np.concatenate([expand(r[3], dtype) for r in rows])
        found = merge(np.concatenate(keys), values, np.repeat(np.arange(len(rows)), sizes))
        cuts = np.cumsum([0, *sizes])
        out += [(r[0], r[1], None, squeeze(found[a:b])) for r, a, b in zip(rows, cuts[:-1], cuts[1:])]
    return table(out)


def settle(questions: DataFrame, merge: Callable, dtype: type, width: int = 8) -> DataFrame:
    """Answer the blocks' questions part by part; see ``merged``."""
    return questions.groupBy("part").applyInArrow(lambda asked: merged(asked, merge, dtype, width), ROWS)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each distinct key starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(first)


def _spread(values: np.ndarray, order: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each key's value at all places where the key stands."""
    out = np.empty(len(order), values.dtype)
    out[order] = np.repeat(values, np.diff(np.append(firsts, len(order))))
    return out


def total(keys: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For every key the sum over all blocks."""
    order, firsts = groups(keys)
    return _spread(np.add.reduceat(count[order].astype(np.int64), firsts), order, firsts)


def repeated(keys: np.ndarray, many: np.ndarray, sender: np.ndarray) -> np.ndarray:
    """For ``settle``: whether a key occurs twice or more anywhere; ``many`` says so for its own block."""
    return (total(keys, 1 + many) > 1).astype(np.uint8)


def earliest(keys: np.ndarray, docs: np.ndarray, sender: np.ndarray) -> np.ndarray:
    """For ``settle``: whether the first document that holds the key is the sender's own."""
    order, firsts = groups(keys)
    return (_spread(np.minimum.reduceat(docs[order], firsts), order, firsts) == docs).astype(np.uint8)
