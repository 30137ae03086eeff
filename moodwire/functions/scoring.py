"""The prediction rule: logistic probability, three-way label, confidence, error fallback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
SCORE_OF_LABEL = {POSITIVE: 1, NEUTRAL: 0, NEGATIVE: -1}

DEFAULT_POS_THRESHOLD = 0.65
DEFAULT_NEG_THRESHOLD = 0.35

# What a row gets when its scoring failed: a neutral label that differs from a real one
# only by confidence 0.0 and the version "error".
ERROR_VERSION = "error"
FALLBACK = (NEUTRAL, 0, 0.0, ERROR_VERSION)

PREDICTION_FIELDS = ("sentiment_label", "sentiment_score", "confidence", "model_version")


def _c(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def logistic(margin: Column) -> Column:
    """p_pos = 1 / (1 + exp(-margin))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def three_way_label(p_pos: Column, pos_threshold: float | Column = DEFAULT_POS_THRESHOLD,
                    neg_threshold: float | Column = DEFAULT_NEG_THRESHOLD) -> Column:
    """positive if p_pos >= pos; else negative if p_pos <= neg; else neutral. Both bounds inclusive.

    Thresholds are not checked: when they overlap, positive wins. Null or NaN p_pos gives null.
    """
    bad = p_pos.isNull() | F.isnan(p_pos)
    return (
        F.when(bad, F.lit(None).cast("string"))
        .when(p_pos >= _c(pos_threshold), F.lit(POSITIVE))
        .when(p_pos <= _c(neg_threshold), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def label_score(label: Column) -> Column:
    """1, 0 or -1 for positive, neutral or negative."""
    return (
        F.when(label == POSITIVE, F.lit(1))
        .when(label == NEGATIVE, F.lit(-1))
        .when(label == NEUTRAL, F.lit(0))
        .cast("int")
    )


def confidence(p_pos: Column) -> Column:
    """max(p_pos, 1 - p_pos): one number from 0.5 to 1, whatever the label."""
    return F.greatest(p_pos, F.lit(1.0) - p_pos)


def prediction_columns(p_pos: Column, version: str | Column,
                       pos_threshold: float | Column = DEFAULT_POS_THRESHOLD,
                       neg_threshold: float | Column = DEFAULT_NEG_THRESHOLD) -> dict[str, Column]:
    """The four prediction fields for a probability; null or NaN p_pos takes the fallback."""
    failed = p_pos.isNull() | F.isnan(p_pos)
    label = three_way_label(p_pos, pos_threshold, neg_threshold)
    ver = version if isinstance(version, Column) else F.lit(version)
    return {
        "sentiment_label": F.when(failed, F.lit(NEUTRAL)).otherwise(label),
        "sentiment_score": F.when(failed, F.lit(0)).otherwise(label_score(label)).cast("int"),
        "confidence": F.when(failed, F.lit(0.0)).otherwise(confidence(p_pos)),
        "model_version": F.when(failed, F.lit(ERROR_VERSION)).otherwise(ver),
    }
