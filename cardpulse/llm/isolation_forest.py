"""Drops documents whose rule statistics stand apart, found with an isolation forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import text_rules

_TREES = 200
#: Rows that each tree sees at least: enough that about ten bad ones are among them, so that most trees know most kinds.
_FITTED_ON = 1024
#: Bad texts in a tree for each good one. Paths are only short for what is rare.
_RARE = 0.01
#: Steps in which anomalies are counted for the threshold.
_STEPS = 10_000
#: The numbers of ``text_rules.shares`` that set bad texts apart: word length, symbols, repeats, capitals, marks, variety.
_COLUMNS = [1, 2, 4, 5, 6, 8]


def _expected(n: np.ndarray) -> np.ndarray:
    """Mean path length among ``n`` rows that nothing sets apart."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n > 1)


def grow_tree(rows: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Nodes of a tree that splits at random: column, split, left child, path length; the right child follows the left."""
    nodes: list[list[float]] = [[]]
    open_ = [(0, rows, 0)]
    while open_:
        at, own, level = open_.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        wide = np.flatnonzero(high > low)
        if level == depth or not len(wide):
            nodes[at] = [0, np.inf, at, level + float(_expected(len(own)))]
            continue
        column = rng.choice(wide)
        split = rng.uniform(low[column], high[column])
        left = own[:, column] <= split
        nodes[at] = [column, split, len(nodes), 0]
        open_ += [(len(nodes), own[left], level + 1), (len(nodes) + 1, own[~left], level + 1)]
        nodes += [[], []]
    return np.array(nodes, float)


def _depth(size: float) -> int:
    return max(1, int(np.ceil(np.log2(max(min(size, _FITTED_ON), 2)))))


class IsolationForest:
    """Trees that split at random; rows which few splits set apart are anomalous."""

    def __init__(self, rows: np.ndarray, trees: int = _TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = min(_FITTED_ON, len(rows))
        own = (rows[rng.choice(len(rows), size, replace=False)] for _ in range(trees))
        self._join([grow_tree(x, _depth(size), rng) for x in own], size)

    @classmethod
    def of_trees(cls, trees: list[np.ndarray], size: float) -> IsolationForest:
        """A forest of grown trees that saw ``size`` rows each."""
        forest = cls.__new__(cls)
        forest._join(trees, size)
        return forest

    def _join(self, trees: list[np.ndarray], size: float) -> None:
        self.depth, self.norm = _depth(size), max(float(_expected(size)), 1.0)
        self.roots = np.cumsum([0, *map(len, trees)])[:-1]
        self.column, self.split, self.left, self.path = np.concatenate(trees).T.copy()
        self.column = self.column.astype(int)
        self.left = self.left.astype(int) + np.repeat(self.roots, [len(x) for x in trees])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the more anomalous."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = self.left[at] + (rows[each, self.column[at]] > self.split[at])
            total += self.path[at]
        return 2 ** (-total / len(self.roots) / self.norm)


def best_threshold(scores: np.ndarray, good: np.ndarray, lost: float, bad: np.ndarray | None = None) -> float:
    """The score from which rows are dropped: most right verdicts among those that lose a share ``lost`` of good rows at most.

    ``good`` tells which rows are good or, together with ``bad``, how many rows with that score are.
    """
    order = np.argsort(-scores, kind="stable")
    bad = (~good if bad is None else bad)[order]
    ordered, good = scores[order], good[order]
    dropped_good, dropped_bad = np.cumsum(good), np.cumsum(bad)
    ends = np.append(ordered[1:] != ordered[:-1], True)
    allowed = ends & (dropped_good <= lost * max(good.sum(), 1))
    gain = np.where(allowed, dropped_bad - dropped_good, -1)
    best = int(gain.argmax()) if len(gain) else 0
    if not len(gain) or gain[best] <= 0:
        return np.inf
    return float(ordered[best] + (ordered[best + 1] if best + 1 < len(ordered) else 0)) / 2


def fit_forest(rows: np.ndarray, good: np.ndarray, lost: float, seed: int = 11) -> tuple[IsolationForest, float]:
    """A forest grown on the good rows with few bad ones among them, and the score from which it drops rows."""
    rare = rows[~good][: int(np.ceil(_RARE * good.sum()))]
    forest = IsolationForest(np.concatenate([rows[good], rare]), seed=seed)
    return forest, best_threshold(forest.scores(rows), good, lost)


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    n = counts["n_words"]
    return (n < 20) | (100 * counts["n_repeat_words"] > 30 * n)


def _labelled_numbers(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``good`` and the numbers that the forest splits, of all labelled texts which pass the base rules."""
    names = [f"x{c}" for c in _COLUMNS]

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch[c].to_numpy() for c in text_rules.COUNTS}
            found = dict(zip(names, map(pa.array, text_rules.shares(counts)[:, _COLUMNS].T.copy())))
            yield pa.record_batch({"doc_id": batch["doc_id"], "good": batch["good"], **found}).filter(pa.array(~fails_base(counts)))

    known = labels.where("quality is not null").select("doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    return counted.join(known, "doc_id").mapInArrow(numbers, "doc_id long, good boolean, " + ", ".join(f"{x} double" for x in names))


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([rows[f"x{c}"].to_numpy() for c in _COLUMNS], axis=1)


def fit_on_all(labelled: DataFrame, lost: float, seed: int = 11) -> tuple[IsolationForest | None, float]:
    """Forest and threshold from all rows of ``labelled``; no forest unless both kinds are there.

    Every good row is dealt to one tree at least, to more while trees would see too few.
    So a tree's share grows with the labels, but its depth and the forest's size do not.
    Bad rows are dealt more sparsely, as they have to be rare. The threshold counts all rows.
    """
    many = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(many) < 2:
        return None, np.inf
    copies = min(_TREES, -(-_TREES * _FITTED_ON // many[True]))
    rare = min(1.0, _RARE * many[True] / many[False])
    size = (many[True] + rare * many[False]) * copies / _TREES
    depth = _depth(size)

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        tree = grow_tree(_matrix(rows), depth, np.random.default_rng([seed, key[0].as_py()]))
        return pa.table({"tree": [key[0].as_py()], "nodes": [tree.ravel()]})

    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    tree = F.col("copy").cast("long") if copies == _TREES else F.pmod(F.xxhash64("doc_id", "copy"), F.lit(_TREES))
    chosen = F.col("good") | (F.pmod(F.xxhash64("copy", "doc_id"), F.lit(1_000_000)) < rare * 1_000_000)
    dealt = labelled.select("*", copy).where(chosen).withColumn("tree", tree).drop("copy")
    grown = dealt.groupBy("tree").applyInArrow(grow, "tree long, nodes array<double>").toArrow().sort_by("tree").combine_chunks()
    forest = IsolationForest.of_trees([x.values.to_numpy().reshape(-1, 4) for x in grown["nodes"]], size)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.floor(forest.scores(_matrix(batch)) * _STEPS).astype(np.int32)
            yield pa.record_batch({"step": pa.array(step), "good": batch["good"]})

    counts = labelled.mapInArrow(steps, "step int, good boolean").groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toArrow()
    step, good, bad = (counts[c].to_numpy() for c in ("step", "good", "bad"))
    return forest, best_threshold((step + 0.5) / _STEPS, good, lost, bad)


def judge_by_rules(docs: DataFrame, labels: DataFrame, lost: float = 0.005) -> DataFrame:
    """Count each text's rule statistics and keep the text unless they are anomalous.

    A text fails the base rules with under 20 words, or if over 30 % of its words
    lie in passages of eight words that it repeats. All others are judged by the
    forest. Forest and threshold come from all labelled documents; the threshold
    drops no more than a share ``lost`` of those with quality 1. Every text of
    ``docs`` is judged.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` of ``labels``.
    Returns ``doc_id``, the counts of ``text_rules``, ``base_failed``, ``anomaly``
    and ``kept``. A NULL text has no words and fails. Repeated rows are judged
    alike; without labels of both kinds only the base rules decide.
    """
    counted = text_rules.count_texts(docs)
    labelled = _labelled_numbers(counted, labels).persist()
    try:
        forest, threshold = fit_on_all(labelled, lost)
    finally:
        labelled.unpersist()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch[c].to_numpy() for c in text_rules.COUNTS}
            failed = fails_base(counts)
            anomaly = forest.scores(text_rules.shares(counts)[:, _COLUMNS]) if forest else np.zeros(len(failed))
            found = {"base_failed": failed, "anomaly": anomaly, "kept": ~failed & (anomaly < threshold)}
            yield pa.record_batch({name: batch[name] for name in batch.schema.names} | {name: pa.array(x) for name, x in found.items()})

    schema = ", ".join(f"{name} {kind}" for name, kind in counted.dtypes)
    return counted.mapInArrow(judge, schema + ", base_failed boolean, anomaly double, kept boolean")
