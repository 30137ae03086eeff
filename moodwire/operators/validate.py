"""Checks of decoded raw events and stored enriched events against the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.scoring import LABELS, label_score
from moodwire.functions.timestamps import parse_event_time

DEFAULT_CHANNEL = "app"
RAW_ERRORS = ("missing_event_id", "missing_customer_id", "missing_text", "bad_timestamp")
ENRICHED_ERRORS = RAW_ERRORS + ("bad_label", "bad_score", "bad_confidence", "missing_model_version")
CHURN_ERRORS = ("bad_churn_score", "bad_churn_label")
CHURN_LABELS = ("low", "medium", "high")


def _errors(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _raw_checks(event_time: Column) -> list[tuple[str, Column]]:
    return [
        ("missing_event_id", F.col("event_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_text", F.col("text").isNull()),
        ("bad_timestamp", event_time.isNull()),
    ]


def validate_raw_events(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC instant or null), ``errors`` (in a fixed order) and ``is_valid``;
    a null channel becomes ``app``. Empty strings, unknown channels and metadata pass."""
    event_time = parse_event_time(F.col("timestamp_utc"))
    out = decoded.withColumn("event_time", event_time)
    return (out.withColumn("errors", _errors(_raw_checks(F.col("event_time"))))
            .withColumn("channel", F.coalesce(F.col("channel"), F.lit(DEFAULT_CHANNEL)))
            .withColumn("is_valid", F.size("errors") == 0))


def validate_enriched_events(docs: DataFrame) -> DataFrame:
    """The raw checks plus prediction checks: the label is one of the three, the score is the
    label's, confidence is a number in [0, 1], and a model version is present."""
    event_time = parse_event_time(F.col("timestamp_utc"))
    conf = F.col("confidence")
    checks = _raw_checks(event_time) + [
        ("bad_label", ~F.coalesce(F.col("sentiment_label").isin(*LABELS), F.lit(False))),
        ("bad_score", F.col("sentiment_score").isNull()
         | ~F.coalesce(F.col("sentiment_score") == label_score(F.col("sentiment_label")), F.lit(False))),
        ("bad_confidence", conf.isNull() | F.isnan(conf) | (conf < 0) | (conf > 1)),
        ("missing_model_version", F.col("model_version").isNull()),
    ]
    # The churn fields are declared by the event schema; they are checked only when present.
    if "churn_risk_score" in docs.columns:
        c = F.col("churn_risk_score")
        checks.append(("bad_churn_score", c.isNull() | F.isnan(c) | (c < 0) | (c > 1)))
    if "churn_risk_label" in docs.columns:
        checks.append(("bad_churn_label", ~F.coalesce(F.col("churn_risk_label").isin(*CHURN_LABELS), F.lit(False))))
    return docs.withColumn("errors", _errors(checks)).withColumn("is_valid", F.size("errors") == 0)
