"""Scores text quality with a model learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import text_rules


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class PositiveUnlabelled:
    """A logistic model that needs no negative examples.

    With the share ``prior`` of good texts known, the loss on negatives follows
    from the unlabelled rows less the positives among them. Where this estimate
    falls below zero the model has begun to learn single rows, so that step is
    turned back (the non-negative risk).
    """

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02):
        self.middle = np.median(positive, axis=0)
        spread = np.quantile(np.abs(positive - self.middle), 0.9, axis=0)
        self.spread = np.maximum(spread, 0.01)
        p, u = self._inputs(positive), self._inputs(unlabelled)
        self.weights = np.zeros(p.shape[1])
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            at_p, at_u = _sigmoid(p @ self.weights), _sigmoid(u @ self.weights)
            as_good = -prior * p.T @ (1 - at_p) / len(p)
            as_bad = u.T @ at_u / len(u) - prior * p.T @ at_p / len(p)
            loss = -np.log(np.maximum(1 - at_u, 1e-12)).mean() + prior * np.log(np.maximum(1 - at_p, 1e-12)).mean()
            slope = as_good + as_bad if loss >= 0 else -as_bad
            slope = slope + 1e-4 * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        """How far each number is from that of usual good texts, on either side."""
        z = np.clip((rows - self.middle) / self.spread, -8, 8)
        return np.concatenate([np.ones((len(rows), 1)), np.maximum(z, 0), np.maximum(-z, 0)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self._inputs(rows) @ self.weights)


def share_of_good(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the scores of both.

    Above any score lie at least as many unlabelled texts as the good ones among
    them, whose part up there is that of the trusted. The score that leaves the
    fewest others gives the closest bound.
    """
    parts = np.linspace(0.5, 0.99, 50)
    above = 1 - np.searchsorted(np.sort(unlabelled), np.quantile(trusted, 1 - parts)) / len(unlabelled)
    return float(np.clip((above / parts).min(), 0.01, 1))


def fit_quality(trusted: np.ndarray, unlabelled: np.ndarray) -> PositiveUnlabelled:
    """A first model, for an even share of good texts, ranks the texts; the second is fitted to the share that follows."""
    ranks = PositiveUnlabelled(trusted, unlabelled, 0.5)
    return PositiveUnlabelled(trusted, unlabelled, share_of_good(ranks.scores(trusted), ranks.scores(unlabelled)))


def _sample(docs: DataFrame, ids: DataFrame, many: int) -> np.ndarray:
    """The numbers of ``many`` texts at most whose id is in ``ids``; no others are counted."""
    few = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(many)
    return text_rules.shares(text_rules.sample(text_rules.count_texts(docs.join(F.broadcast(few), "doc_id", "left_semi")), many))


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, held_out: Column | None = None) -> DataFrame:
    """The chance that each text is good, judged by its whole wording and layout.

    Learns from two samples of ``fit_rows`` texts at most, taken by a hash of their
    ids: the trusted ones, with quality 1 in ``labels``, and unlabelled ones from all
    of ``docs``. The share of good texts is estimated from both, so ``labels`` may
    name good texts only. Texts for which ``held_out`` is true are in neither sample.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` of ``labels``.
    Returns ``doc_id`` and ``score``, from 0 to 1. A NULL text counts as empty and
    gets a score too. Repeated rows score alike; without trusted texts every score
    is the mean quality in ``labels`` of documents outside ``held_out``, or 0.5.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    ids = (docs if held_out is None else docs.where(~held_out)).select("doc_id")
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long"))
    trusted, model, flat = _sample(docs, ids.join(good, "doc_id", "left_semi"), fit_rows), None, 0.5
    if len(trusted):
        model = fit_quality(trusted, _sample(docs, ids, fit_rows))
    else:
        mean = labels.join(ids, "doc_id", "left_semi").agg(F.avg(F.col("quality").cast("int"))).first()[0]
        flat = 0.5 if mean is None else mean

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rules.count_batches(batches):
            shares = text_rules.shares({c: batch[c].to_numpy() for c in text_rules.COUNTS})
            found = model.scores(shares) if model else np.full(len(shares), flat)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(found)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
