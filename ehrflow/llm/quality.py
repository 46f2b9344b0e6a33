"""A quality classifier learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.textblocks import BLOCK_ROWS, text_blocks
from ehrflow.llm.textfeatures import ShapeFeatures, feature_rows, held_out, sampled

#: Documents of either kind that the model is fitted on.
SAMPLE_POSITIVE = 2000
SAMPLE_UNLABELLED = 4000
#: A document counts as good from this score on.
GOOD = 0.7


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative unbiased risk with logistic loss; the last weight is the offset.

    The risk is ``prior * loss(positive, +1) + max(0, loss(unlabelled, -1) -
    prior * loss(positive, -1))``.  Where the second term turns negative the
    model has begun to fit the sample itself, and the step goes back up.
    """
    # Most pairs of shapes never occur; their weights stay 0.
    used = np.flatnonzero(positive.any(0) | unlabelled.any(0))
    p = np.hstack([positive[:, used], np.ones((len(positive), 1), np.float32)])
    u = np.hstack([unlabelled[:, used], np.ones((len(unlabelled), 1), np.float32)])
    w, mean, square = (np.zeros(p.shape[1], np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        push = sigmoid(at_u) @ u / len(u) - prior * sigmoid(at_p) @ p / len(p)
        grad = push - prior * sigmoid(-at_p) @ p / len(p) if negative >= 0 else -push
        grad = grad + penalty * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w = w - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    weights[[*used, -1]] = w
    return weights


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, low: float = 0.1) -> float:
    """Share of good documents among unlabelled ones, where no bad ones are known.

    A classifier tells trusted from unlabelled documents.  Hardly any bad
    document scores like the upper nine tenths of the trusted ones, so the
    unlabelled that do are nine tenths of the good ones among them.  Scores
    are compared on the halves that the classifier was not fitted on.
    """
    w = fit_logistic_pair(positive[::2], unlabelled[::2])
    p, u = (x[1::2] @ w[:-1] if len(x) > 1 else x @ w[:-1] for x in (positive, unlabelled))
    return float(np.clip((u > np.quantile(p, low)).mean() / (1 - low), 0.01, 0.99))


def fit_logistic_pair(p: np.ndarray, u: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression that tells two samples of equal weight apart, by accelerated gradient descent."""
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (p, u))
    rate = 8 / max((p**2).sum(1).mean() + (u**2).sum(1).mean(), 1e-9)
    w = ahead = np.zeros(p.shape[1], np.float32)
    for t in range(steps):
        slope = (sigmoid(u @ ahead) @ u / len(u) - sigmoid(-(p @ ahead)) @ p / len(p)) / 2 + penalty * ahead
        step = ahead - rate * slope
        ahead = step + t / (t + 3) * (step - w)
        w = step
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, sample_positive: int = SAMPLE_POSITIVE, sample_unlabelled: int = SAMPLE_UNLABELLED) -> np.ndarray | None:
    """Fit on bounded samples outside the held-out quarter.

    The class prior is the share of good documents among the labelled ones,
    or estimated from the texts where only good ones are labelled.  Without labelled good documents there is nothing to learn, and no model.
    """
    texts = docs.select("doc_id", "text").filter(~held_out())
    marks = labels.select("doc_id", "quality").filter(F.col("quality").isNotNull() & ~held_out())
    counts = {row.quality: row.n for row in marks.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if not counts.get(1):
        return None
    trusted = sampled(marks.filter("quality = 1").dropDuplicates(["doc_id"]), F.lit(1), sample_positive, seed=21).select("doc_id")
    positive, _ = feature_rows(texts.join(F.broadcast(trusted), "doc_id"), ShapeFeatures, F.lit(1))
    unlabelled, _ = feature_rows(sampled(texts, F.lit(0), sample_unlabelled, seed=22), ShapeFeatures, F.lit(0))
    if not len(positive):
        return None
    labelled = sum(counts.values())
    prior = counts[1] / labelled if counts[1] < labelled else estimated_prior(positive, unlabelled)
    return fit_positive_unlabelled(positive, unlabelled, prior)


def score_quality(docs: DataFrame, model: np.ndarray | None, threshold: float = GOOD) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better
    documents) and ``predicted`` (1 from ``threshold`` on) per row.  A null text
    counts as empty; without a model every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = ShapeFeatures()
        for batch in batches:
            for block in text_blocks(batch.column(2), block_rows=BLOCK_ROWS):
                n = len(block.starts)
                score = sigmoid(features(block) @ model[:-1] + model[-1]).astype(np.float64) if model is not None else np.full(n, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), batch.column(1).slice(block.first, n), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")
