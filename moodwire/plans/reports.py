"""Dashboard reports over enriched events and the document store.

All are grouped aggregations: partial aggregation on the map side means a hot key (one
customer writes a tenth of the reviews) costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.functions.timestamps import utc_date, utc_hour

from moodwire.model.stored import DEFAULT_VERSION
from moodwire.operators.validate import validate_raw_events
from moodwire.plans.common import decoded_messages, valid_enriched_events
from moodwire.tables import read_spread, read_table


def sentiment_by_channel_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    ev = valid_enriched_events(spark, folder, version)
    return ev.groupBy("channel", "sentiment_label").agg(
        F.count(F.lit(1)).alias("events"), F.avg("confidence").alias("mean_confidence"))


def daily_sentiment_trend_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Per UTC day of event time and label: count and share of the day. The window runs over the
    aggregated rows (at most three per day), not over events."""
    ev = valid_enriched_events(spark, folder, version)
    per = ev.groupBy(utc_date(F.col("event_time")).alias("day"), "sentiment_label").agg(F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("events") / day_total)


def _customer_summary(ev: DataFrame) -> DataFrame:
    def n(label: str):
        return F.count(F.when(F.col("sentiment_label") == label, 1)).alias(label)

    return ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), n("positive"), n("neutral"), n("negative"),
        F.avg("sentiment_score").alias("mean_score"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def customer_sentiment_summary_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return _customer_summary(valid_enriched_events(spark, folder, version))


def top_negative_customers_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, k: int = 20) -> DataFrame:
    """The k customers with the most negative reviews (ties: smaller id). Each task keeps its own
    top k and only those are merged (TakeOrderedAndProject), so the merge holds k rows per task."""
    summary = _customer_summary(valid_enriched_events(spark, folder, version)).where(F.col("negative") > 0)
    top = summary.orderBy(F.desc("negative"), F.asc("customer_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("negative"), F.asc("customer_id"))).cast("int").alias("rank"),
                      "customer_id", "negative", "reviews")


def approx_distinct_customers_by_channel_job(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per channel over valid events (about 1% error)."""
    ev = validate_raw_events(decoded_messages(spark, folder)).where(F.col("is_valid"))
    return ev.groupBy("channel").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_heavy_customers_job(spark: SparkSession, folder: str, min_share: float = 0.02) -> DataFrame:
    """Customers sending at least ``min_share`` of the messages that name a customer. Counts are
    exact (map-side combined); the total is one scalar from a count of the same scan."""
    d = decoded_messages(spark, folder, keep=()).where(F.col("customer_id").isNotNull()).select("customer_id")
    total = d.count()
    counts = d.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    if total == 0:
        return counts.select("customer_id", F.lit(0.0).alias("share")).limit(0)
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "customer_id", (F.col("n") / F.lit(float(total))).alias("share"))


def error_rate_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "enriched_docs")
    return (docs.groupBy(utc_hour(F.col("stored_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("model_version") == "error", 1)).alias("error_docs"))
        .withColumn("error_share", F.col("error_docs") / F.col("docs")))


def customer_latest_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most recently stored review (ties: larger _id), via a max over a struct,
    aggregated map-side."""
    docs = read_table(spark, folder, "enriched_docs").where(F.col("customer_id").isNotNull())
    latest = F.max(F.struct("stored_at", "_id", "event_id", "sentiment_label", "confidence"))
    return docs.groupBy("customer_id").agg(latest.alias("m")).select(
        "customer_id", "m._id", "m.event_id", "m.sentiment_label", "m.confidence", "m.stored_at")


def churn_risk_scoring_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Every raw message enriched, with the library's churn-risk rule attached."""
    from moodwire.operators.churn import churn_risk
    from moodwire.plans.common import enriched_messages

    return churn_risk(enriched_messages(spark, folder, version))


# Channels the event schema documents.
DOCUMENTED_CHANNELS = ("app", "web", "email", "callcenter", "social")


def channel_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel value on valid raw events: how many events use it, and whether it is a
    documented channel, one that differs only by case or surrounding white space, or unknown."""
    from moodwire.functions.text import strip_ws

    ev = validate_raw_events(decoded_messages(spark, folder)).where(F.col("is_valid"))
    counts = ev.groupBy("channel").agg(F.count(F.lit(1)).alias("events"))
    kind = (F.when(F.col("channel").isin(*DOCUMENTED_CHANNELS), "documented")
            .when(F.lower(strip_ws(F.col("channel"))).isin(*DOCUMENTED_CHANNELS), "case_or_padding")
            .otherwise("unknown"))
    return counts.withColumn("kind", kind)


def store_rescore_impact_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """How stored labels would move if every document were re-scored with ``version``: one row
    per (stored model version, stored label, new label) with the number of documents."""
    from moodwire.plans.common import stored_model
    from moodwire.model.stored import score

    docs = read_spread(spark, folder, "enriched_docs").select(
        "text", F.col("model_version").alias("stored_version"), F.col("sentiment_label").alias("stored_label"))
    rescored = score(docs, stored_model(spark, folder, version), keep_p_pos=False)
    return rescored.groupBy("stored_version", "stored_label", F.col("sentiment_label").alias("new_label")).agg(
        F.count(F.lit(1)).alias("documents"))
