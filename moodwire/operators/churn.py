"""A churn-risk score per enriched event.

The event schema declares a churn risk (a score in [0, 1] and a low/medium/high label) but
nothing defines it; this is the library's own rule, versioned as ``churn-share-v1``:

    customer_share = (negative reviews of the customer + 1) / (reviews of the customer + 3)
    event_weight   = 1.0 for a negative event, 0.5 neutral, 0.0 positive
    score          = 0.7 * customer_share + 0.3 * event_weight

The customer share is a smoothed negative rate (a customer with no history starts at 1/3).
Labels: low below 1/3, medium below 2/3, high otherwise. Customer counts are aggregated map-side.
The few customers with a large share of all events get theirs by broadcast, so that their events
stay where they are; all others are joined on customer_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.session import new_run_dir

CHURN_VERSION = "churn-share-v1"
LOW_BELOW, MEDIUM_BELOW = 1.0 / 3.0, 2.0 / 3.0
HEAVY = 1_000  # customers with more than 1/HEAVY of all events are heavy; there are fewer than HEAVY of them


def churn_risk(enriched: DataFrame) -> DataFrame:
    """Append churn_risk_score, churn_risk_label and churn_model_version to enriched events.
    Events without a customer get the event weight on an empty history."""
    spark, path = enriched.sparkSession, new_run_dir(enriched.sparkSession, "customer_totals")
    (enriched.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
     .agg(F.count(F.lit(1)).alias("__reviews"), F.count(F.when(F.col("sentiment_label") == "negative", 1)).alias("__negative"))
     .write.parquet(path))
    totals = spark.read.parquet(path)
    least = (totals.agg(F.sum("__reviews")).first()[0] or 0) // HEAVY
    heavy = totals.where(F.col("__reviews") > least).withColumnsRenamed({"__reviews": "__heavy_reviews", "__negative": "__heavy_negative"})
    marked = enriched.join(F.broadcast(heavy), "customer_id", "left")
    # Heavy and missing customers need no second join: a key of their own, which no customer has, keeps them spread.
    known = F.col("__heavy_reviews").isNotNull() | F.col("customer_id").isNull()
    key = F.struct(known.alias("known"), F.when(known, F.xxhash64("event_id", "text").cast("string")).otherwise(F.col("customer_id")).alias("id"))
    light = totals.where(F.col("__reviews") <= least).withColumn("__key", F.struct(F.lit(False).alias("known"), F.col("customer_id").alias("id")))
    joined = (marked.withColumn("__key", key).join(light.drop("customer_id"), "__key", "left")
              .withColumns({"__reviews": F.coalesce("__heavy_reviews", "__reviews"), "__negative": F.coalesce("__heavy_negative", "__negative")}))
    share = (F.coalesce(F.col("__negative"), F.lit(0)) + 1) / (F.coalesce(F.col("__reviews"), F.lit(0)) + 3)
    weight = (F.when(F.col("sentiment_label") == "negative", 1.0)
              .when(F.col("sentiment_label") == "neutral", 0.5).otherwise(0.0))
    score = F.lit(0.7) * share + F.lit(0.3) * weight
    label = F.when(score < LOW_BELOW, "low").when(score < MEDIUM_BELOW, "medium").otherwise("high")
    return (joined.withColumn("churn_risk_score", score).withColumn("churn_risk_label", label)
            .withColumn("churn_model_version", F.lit(CHURN_VERSION)).drop("__key", "__reviews", "__negative", "__heavy_reviews", "__heavy_negative"))
