"""Correcting a stored model's probabilities against labelled text.

The corrected probability is a logistic curve over the model's margin, fitted with Platt's softened
targets. A straight line over the margin is again a stored model with another intercept and weight
scale, so the correction costs nothing when scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import tokens
from moodwire.model.stored import StoredModel, margin_of

MAX_PASSES = 100


@dataclass(frozen=True)
class Calibration:
    """The corrected model, the line that corrects its margins, and the mean log loss before and after."""
    model: StoredModel
    lines: int
    slope: float
    shift: float
    loss_before: float
    loss_after: float


def _log_loss(margin: Column, target: Column) -> Column:
    """-(t ln q + (1 - t) ln(1 - q)) with q the logistic of the margin; finite for every finite margin."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - target * margin


def _fit_line(rows: DataFrame) -> tuple[float, float]:
    """slope and shift with the least mean log loss of ``target``, by Newton steps that are halved until they help.

    Each pass over ``rows`` (margin, target) is one aggregate of six sums.
    """
    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        x = F.col("margin")
        f = F.lit(float(at[0])) * x + F.lit(float(at[1]))
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(-f))
        off, w = q - F.col("target"), q * (F.lit(1.0) - q)
        loss, gx, g1, hxx, hx1, h11 = rows.agg(F.avg(_log_loss(f, F.col("target"))), F.avg(off * x), F.avg(off),
                                               F.avg(w * x * x), F.avg(w * x), F.avg(w)).first()
        return loss, np.array([gx, g1]), np.array([[hxx, hx1], [hx1, h11]])

    line = np.array([1.0, 0.0])
    loss, gradient, curvature = measure(line)
    # Least squares takes the shortest step where equal margins leave the line open.
    step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
    for _ in range(MAX_PASSES):
        if np.abs(step).max() <= 1e-10 * (1 + np.abs(line).max()):
            break
        tried = measure(line - step)
        if tried[0] > loss + 1e-14:
            step = step / 2
            continue
        line, (loss, gradient, curvature) = line - step, tried
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
    return float(line[0]), float(line[1])


def recalibrate(model: StoredModel, corpus: DataFrame, version: str | None = None) -> Calibration:
    """Fit the correction on a corpus of (text, label), every row counting; ``model`` stays as it is.

    The corrected model keeps buckets, weights and thresholds. ``version`` names it, by default after
    the old one. A corpus without rows is an error.
    """
    positive = F.col("label") == "positive"
    rows = corpus.select(margin_of(tokens(F.col("text")), model).alias("margin"), positive.alias("positive")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        p, n = rows.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
        if not p + n:
            raise ValueError("no labelled text to calibrate with")
        target = F.when(F.col("positive"), (p + 1) / (p + 2)).otherwise(1 / (n + 2))
        slope, shift = _fit_line(rows.select("margin", target.alias("target")))
        own = F.col("positive").cast("double")
        before, after = rows.agg(F.avg(_log_loss(F.col("margin"), own)),
                                 F.avg(_log_loss(F.lit(slope) * F.col("margin") + F.lit(shift), own))).first()
    finally:
        rows.unpersist()
    corrected = replace(model, version=version or f"{model.version}-calibrated", intercept=slope * model.intercept + shift,
                        weight_scale=model.weight_scale / slope if slope else float("inf"))
    return Calibration(corrected, p + n, slope, shift, before, after)
