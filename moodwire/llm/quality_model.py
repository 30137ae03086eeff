"""Quality classifier: support vectors on naive-Bayes features.

A text's features are the n-grams that occur in it (three bytes each, hashed), plus one for a
word said three times in a row. Each indicator is scaled by the log ratio of its frequency in
good and bad texts, and a linear model is fitted to the scaled features with hinge loss by dual
coordinate descent. Margins become probabilities by a logistic curve fitted on texts set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import per_text, words
from moodwire.llm.labelled import labelled_sample

BUCKETS = 1 << 18
# Labelled texts used for fitting, per class; bounds what the driver holds (about 4 kB each).
SAMPLE_PER_CLASS = 3_000
# Weight of the hinge loss against the size of the weights.
COST = 10.0
_BLOCK = 1 << 20
_REPEATED_WORD = BUCKETS - 1


def features(text: bytes) -> np.ndarray:
    """Sorted buckets of the n-grams that occur in a text."""
    found = np.empty(0, np.int32)
    for at in range(0, len(text) - 2, _BLOCK):
        b = np.frombuffer(text[at:at + _BLOCK + 2], np.uint8).astype(np.uint32)
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        own = np.unique((grams * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32)
        found = np.union1d(found, own) if found.size else own
    tokens = words(text)
    if any(a == b == c for a, b, c in zip(tokens, tokens[1:], tokens[2:])):
        found = np.union1d(found, np.int32(_REPEATED_WORD))
    return found


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed share of occurrences in good and in bad texts."""
    counts = np.ones((2, BUCKETS))
    for found, label in zip(rows, good):
        counts[int(label)][found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: np.ndarray,
                            size: int, epochs: int = 20, seed: int = 7) -> np.ndarray:
    """Weights minimising |w|^2 / 2 + sum of cost * hinge loss, over sparse rows and labels of -1 and 1."""
    weights, dual = np.zeros(size), np.zeros(len(rows))
    norms = [float(v @ v) for v in values]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            if norms[i]:
                slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
                moved = min(max(dual[i] - slope / norms[i], 0.0), cost[i])
                weights[rows[i]] += (moved - dual[i]) * signs[i] * values[i]
                dual[i] = moved
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(good | margin) by damped Newton steps, with slightly softened targets."""
    n = np.array([np.sum(good == 0), np.sum(good == 1)])
    target = np.where(good == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x, beta = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0])), -2, 2)
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket weights (naive-Bayes ratio times fitted weight), their scaling, and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margin(self, found: np.ndarray) -> float:
        scale = np.sqrt(np.sum(self.ratios[found] ** 2)) if found.size else 0.0
        return float(self.weights[found].sum() / scale + self.bias) if scale else self.bias

    def score(self, text: bytes) -> float:
        """Probability from 0 to 1 that a text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.intercept, -30, 30))))


def _fit_weights(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    ratios = log_count_ratios(rows, good)
    scaled = [ratios[r] / (np.linalg.norm(ratios[r]) or 1.0) for r in rows]
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    cost = COST * np.where(good == 1, 0.5 / share[0], 0.5 / share[1])
    # The bias is the weight of a constant feature in an extra last bucket.
    rows = [np.append(r, BUCKETS) for r in rows]
    w = dual_coordinate_descent(rows, [np.append(v, 1.0) for v in scaled], 2.0 * good - 1, cost, BUCKETS + 1)
    return QualityModel(w[:-1] * ratios, ratios, float(w[-1]), 1.0, 0.0)


def fit(docs: DataFrame, labels: DataFrame, training: Column, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on a bounded sample of labelled texts for which ``training`` (over ``labels``) holds.

    Features are extracted on the executors. With one class or no labels at all the model gives
    every text the share of good labels seen, or 0.5.
    """
    sample = labelled_sample(docs, labels, label, per_class, training)
    found = per_text(lambda t: features(t).tolist(), "array<int>", pa.list_(pa.int32()))
    taken = sample.select("doc_id", "label", found.alias("found")).toArrow().sort_by("doc_id")
    good = np.array(taken["label"].to_pylist(), float)
    rows = [np.asarray(r.values, np.int64) for r in taken["found"]]
    if len(set(good)) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    # The curve comes from margins of texts that the weights have not seen; then all texts are used.
    aside = np.arange(len(good)) % 4 == 0
    if len(set(good[~aside])) == 2:
        partial = _fit_weights([r for r, a in zip(rows, aside) if not a], good[~aside])
        slope, intercept = fit_logistic(np.array([partial.margin(r) for r, a in zip(rows, aside) if a]), good[aside])
    else:
        slope, intercept = 1.0, 0.0
    whole = _fit_weights(rows, good)
    return QualityModel(whole.weights, whole.ratios, whole.bias, max(slope, 0.1), intercept)


def score_column(docs: DataFrame, model: QualityModel, column: str = "text") -> Column:
    """Score of each whole text of ``docs``; null and empty texts score by the model's bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(lambda t: shared.value.score(t), "double", pa.float64(), column)
