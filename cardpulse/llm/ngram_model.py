"""Scores documents with a word-pair model whose parts are mixed by deleted interpolation.

A token's probability mixes three estimates: how often it follows the word before
it, how often it occurs at all, and an equal share for every word. The mixture
depends on how often the word before was seen. Weights come from expectation
maximisation on held-out counts: each block of documents is scored with the counts
of all other blocks, so every training document serves once as held-out text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import lookup, words

_START, _END = np.uint64(0x5DEECE66D0000001), np.uint64(0xD1B54A32D192ED03)
_SCORES = pa.schema([("doc_id", pa.int64()), ("trains", pa.bool_()), *((n, pa.int64()) for n in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())])
#: Held-out tokens are counted by context frequency and two estimates, each in so many steps per factor of two.
_BUCKETS, _STEPS, _PER_BIT = 48, 128, 3
#: Tokens that are worked on at a time.
_SLICE = 1 << 18

def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, of what stands before each, and where each text starts."""
    data, offsets = words.flat(table["text"])
    starts, ends, firsts = words.spans(data, offsets)
    firsts = firsts + np.arange(len(firsts))
    tokens = np.full(firsts[-1], _END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[firsts[1:] - 1] = False
    tokens[is_word] = words.hashes(data, starts, ends, lower=True)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[firsts[:-1]] = _START
    return tokens, before, firsts


def _keys(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of single tokens and of pairs (the last bit tells which), and each token's place in them for either."""
    single, of_single = np.unique(words.mix(tokens) & ~np.uint64(1), return_inverse=True)
    of_single = of_single.astype(np.int32)
    pair, of_pair = np.unique(words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | np.uint64(1), return_inverse=True)
    of_pair = of_pair.astype(np.int32)
    keys = np.concatenate([single, pair])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int32)
    place[order] = np.arange(len(keys), dtype=np.int32)
    return keys[order], place[of_single], place[len(single) :][of_pair]


def _contexts(single: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each token the key of what stands before it; a text's start counts as often as an end."""
    before = np.empty_like(single)
    before[1:] = single[:-1]
    before[firsts[:-1]] = single[-1]
    return before


def _slices(n: int) -> Iterator[slice]:
    return (slice(k, min(k + _SLICE, n)) for k in range(0, n, _SLICE))


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1.0).astype(np.int64), _BUCKETS - 1)


def learn_weights(cells: np.ndarray, counts: np.ndarray, n: int, v: int, least_change: float = 1e-4) -> np.ndarray:
    """Expectation maximisation over held-out tokens that are counted by (bucket, pair estimate, token count).

    Returns for each bucket the weights of the pair, single and uniform estimates,
    once no weight changes by more than ``least_change``.
    """
    bucket, pair, single = cells // _STEPS**2, cells // _STEPS % _STEPS, cells % _STEPS
    p = np.stack([
        np.where(pair, 2.0 ** (-(pair - 1) / _PER_BIT), 0),
        np.where(single, 2.0 ** ((single - 1) / _PER_BIT), 0) / max(n, 1),
        np.full(len(cells), 1 / (v + 1)),
    ])
    weights = np.full((_BUCKETS, 3), 1 / 3)
    change = 1.0
    while change > least_change:
        shares = weights[bucket].T * p
        shares *= counts / shares.sum(axis=0)
        sums = np.stack([np.bincount(bucket, s, _BUCKETS) for s in shares], axis=1) + 1e-3
        before, weights = weights, sums / sums.sum(axis=1, keepdims=True)
        change = np.abs(weights - before).max()
    return weights


def score_texts(docs: DataFrame, trains: str = "trains") -> DataFrame:
    """Log10 probabilities of all texts under a model learned from those that ``trains`` marks.

    Tokens are the words of a text, A-Z in lower case, and one end. Takes
    ``doc_id``, ``text`` and the boolean column ``trains``. Returns ``doc_id``,
    ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one estimates of single tokens) and
    ``score``. A NULL text has only its end. NULL in ``trains`` counts as false.
    With nothing to learn from, every token is as likely as the unknown word. An
    empty table gives an empty result.
    """
    docs = docs.withColumn("trains", F.coalesce(F.col(trains).cast("boolean"), F.lit(False)))
    blocks, parts = lookup.text_blocks(docs, "trains")

    def read(table: pa.Table) -> tuple:
        table, _ = lookup.in_order(table)
        tokens, before, firsts = _tokens(table)
        keys, single, pair = _keys(tokens, before)
        learns = np.repeat(table["trains"].to_numpy(), np.diff(firsts))
        own = sum(np.bincount(of[learns], minlength=len(keys)) for of in (single, pair))
        return table, firsts, learns, keys, single, pair, own

    def ask_counts(block: int, table: pa.Table, _: None) -> pa.Table:
        *_, keys, _, _, own = read(table)
        return lookup.question(block, parts, keys, own.astype(np.uint32))

    def of_part(asked: pa.Table) -> pa.Table:
        sums = []

        def merge(keys: np.ndarray, own: np.ndarray, sender: np.ndarray) -> np.ndarray:
            total = lookup.total(keys, own)
            single = (keys & np.uint64(1)) == 0
            sums.append((int(own[single].sum()), len(np.unique(keys[single & (total > 0)]))))
            return total

        found = lookup.merged(asked, merge, np.uint32)
        return pa.concat_tables([found, lookup.table([(-1, 0, None, np.array(sums, np.int64).tobytes())])])

    def held_out(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        """How many of the block's training tokens fall in each cell, by the counts of all other blocks."""
        _, firsts, learns, _, single, pair, own = read(table)
        rest = lookup.answer(answers, np.int64)[1] - own
        before, cells = _contexts(single, firsts), np.zeros(_BUCKETS * _STEPS**2, np.int64)
        for part in _slices(len(single)):
            context, alone, both = (rest[of[part][learns[part]]] for of in (before, single, pair))
            with np.errstate(divide="ignore", invalid="ignore"):
                seen = np.where(both > 0, 1 + np.rint(_PER_BIT * np.log2(context / both)), 0)
                alone = np.where(alone > 0, 1 + np.rint(_PER_BIT * np.log2(alone)), 0)
            seen, alone = (np.clip(x, 0, _STEPS - 1).astype(np.int64) for x in (seen, alone))
            cells += np.bincount((_bucket(context) * _STEPS + seen) * _STEPS + alone, minlength=len(cells))
        filled = np.flatnonzero(cells)
        return pa.table({"cell": filled, "n": cells[filled]})

    def learn(table: pa.Table) -> pa.Table:
        cell, n = table["cell"].to_numpy(), table["n"].to_numpy()
        tokens, types = (int(n[cell == k].sum()) for k in (-1, -2))
        weights = learn_weights(cell[cell >= 0], n[cell >= 0], tokens, types)
        return pa.table({"data": [np.array([tokens, types, *weights.ravel()]).tobytes()]})

    def score(block: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([[]] * len(_SCORES), schema=_SCORES)
        table, firsts, _, _, single, pair, _ = read(table)
        model, counts = lookup.answer(answers, np.int64)
        n, v, *weights = np.frombuffer(model, np.float64)
        weights, before = np.array(weights).reshape(-1, 3), _contexts(single, firsts)
        known, base, logs = np.zeros(len(single), np.int64), np.zeros(len(single)), np.zeros(len(single))
        for part in _slices(len(single) if n else 0):
            context, alone, both = (counts[of[part]] for of in (before, single, pair))
            estimates = np.stack([both / np.maximum(context, 1), alone / n, np.full(len(alone), 1 / (v + 1))])
            logs[part] = np.log10((weights[_bucket(context)].T * estimates).sum(axis=0))
            base[part] = np.log10((alone + 1) / (n + v + 1))
            known[part] = alone > 0
        by_text = lambda x: np.add.reduceat(x, firsts[:-1])
        return pa.table({
            "doc_id": table["doc_id"],
            "trains": table["trains"],
            "n_tokens": np.diff(firsts).astype(np.int64),
            "n_known": by_text(known),
            "train_tokens": np.full(len(table), int(n), np.int64),
            "base_score": by_text(base),
            "score": by_text(logs),
        })

    answers = lookup.ask(blocks, ask_counts).groupBy("part").applyInArrow(of_part, lookup.ROWS)
    counts = answers.where("block >= 0")
    sums = answers.where("block < 0").select("data")
    sums = sums.mapInArrow(_read_sums, "cell long, n long")
    cells = lookup.ask(blocks, held_out, counts, "cell long, n long")
    model = cells.union(sums).groupBy("cell").agg(F.sum("n").alias("n")).groupBy().applyInArrow(learn, "data binary")
    model = model.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"), F.lit(-1).alias("part"), F.lit(None).cast("binary").alias("keys"), "data")
    schema = "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return lookup.ask(blocks, score, counts.union(model), schema)


def _read_sums(batches):
    for batch in batches:
        n, v = (sum(x) for x in zip((0, 0), *(np.frombuffer(d, np.int64) for d in batch["data"].to_pylist())))
        yield pa.record_batch({"cell": pa.array([-1, -2], pa.int64()), "n": pa.array([int(n), int(v)], pa.int64())})
