"""Jobs over the raw review topic: decode, validate, quarantine, audit and de-duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.timestamps import utc_date

from moodwire import storage
from moodwire.operators.events import RAW_EVENT_SCHEMA, decode_events
from moodwire.operators.validate import validate_raw_events, validate_enriched_events
from moodwire.plans.common import decoded_messages
from moodwire.session import new_run_dir
from moodwire.sources.topic import read_topic_history
from moodwire.tables import read_spread, read_table, spread, table_path


def scan_topic_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_history(spark, table_path(folder, "raw_messages")).select("partition", "offset", "broker_ts", "value")


# Members of an enriched message; some producers also publish a churn risk.
PUBLISHED_SCHEMA = T.StructType([
    *RAW_EVENT_SCHEMA.fields,
    T.StructField("sentiment_label", T.StringType()), T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("churn_risk_score", T.DoubleType()),
    T.StructField("churn_risk_label", T.StringType()), T.StructField("model_version", T.StringType()),
])


def enriched_topic_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the enriched topic as stored, with its decoded members: what consumers
    received. A score that is not a JSON number is null and leaves the other members alone."""
    msgs = spread(read_topic_history(spark, table_path(folder, "enriched_messages")))
    return decode_events(msgs, keep=["msg_id", "partition", "offset", "broker_ts", "value"], schema=PUBLISHED_SCHEMA)


def reconcile_store_and_enriched_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose distinct predictions differ between the document store and the enriched topic,
    since either sink can fail alone. Both sides meet in one aggregation, combined map-side, that
    keeps per event only its few distinct (label, version) pairs."""
    sides = [side.select("event_id", F.struct("sentiment_label", "model_version").alias("prediction"), F.lit(stored).alias("in_store"))
             for side, stored in ((read_table(spark, folder, "enriched_docs"), True), (enriched_topic_history_job(spark, folder), False))]
    both, in_store = sides[0].unionByName(sides[1]).where(F.col("event_id").isNotNull()), F.col("in_store")

    def of(side):
        return F.array_sort(F.collect_set(F.when(side, F.col("prediction"))))

    events = both.groupBy("event_id").agg(F.count_if(in_store).alias("stored"), F.count_if(~in_store).alias("published"),
                                          (of(in_store) == of(~in_store)).alias("alike"))
    difference = F.when(F.col("published") == 0, "store_only").when(F.col("stored") == 0, "topic_only").otherwise("prediction")
    return events.where(~F.col("alike")).select("event_id", difference.alias("difference"), "stored", "published")


def decode_events_json_job(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_messages(spark, folder)


def validate_raw_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_raw_events(decoded_messages(spark, folder)).select(
        "msg_id", "event_id", "customer_id", "text", "channel", "event_time", "errors", "is_valid")


def validate_enriched_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_enriched_events(read_spread(spark, folder, "enriched_docs")).select("_id", "errors", "is_valid")


def split_valid_invalid(checked: DataFrame, valid_root: str, quarantine_root: str) -> tuple[str, str]:
    """Write valid events and quarantined messages (raw value as text, errors) to two tables.
    ``is_valid`` decides the side, so every message lands on exactly one."""
    checked = checked.persist()
    try:
        valid = storage.write_version(checked.where(F.col("is_valid")).drop("errors", "is_valid", "value"), valid_root)
        quarantine = storage.write_version(
            checked.where(~F.col("is_valid")).select("msg_id", F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "errors"),
            quarantine_root)
    finally:
        checked.unpersist()
    return valid, quarantine


def quarantine_invalid_events_job(spark: SparkSession, folder: str) -> DataFrame:
    checked = validate_raw_events(decoded_messages(spark, folder, keep=("msg_id", "value")))
    root = new_run_dir(spark, "quarantine")
    _, q = split_valid_invalid(checked, root + "/valid", root + "/quarantine")
    return spark.read.parquet(q)


def duplicate_event_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids in two or more messages; distinct_values > 1 means the id was reused."""
    d = decoded_messages(spark, folder, keep=("broker_ts", "value")).where(F.col("event_id").isNotNull())
    return (d.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.col("value")).alias("distinct_values"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
        .where(F.col("messages") >= 2))


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """First delivery of every event id, with all its fields: earliest broker time, then partition, then
    offset. The choice is aggregated map-side, so a hot id costs one row per task."""
    d = decoded_messages(spark, folder, keep=("msg_id", "broker_ts", "partition", "offset")).where(F.col("event_id").isNotNull())
    fields = F.struct("msg_id", "customer_id", "text", "channel", "timestamp_utc", "metadata")
    return d.groupBy("event_id").agg(F.min_by(fields, F.struct("broker_ts", "partition", "offset")).alias("m")).select("event_id", "m.*")


def dedupe_raw_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_deliveries(spark, folder).drop("metadata")


def metadata_source_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    d = decoded_messages(spark, folder, keep=())
    extra = F.coalesce(F.exists(F.map_keys("metadata"), lambda k: k != F.lit("source")), F.lit(False))
    return (d.groupBy(F.col("metadata")["source"].alias("source"), "channel")
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(extra, 1)).alias("with_extra")))


def event_lateness_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: how many messages arrived, how many carry a valid time, how many
    were over 1 h / 24 h late or early, and the largest lateness in whole seconds."""
    d = validate_raw_events(decoded_messages(spark, folder, keep=("broker_ts",)))
    late_us = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    hour_us = 3_600_000_000
    return (d.groupBy(utc_date(F.col("broker_ts")).alias("broker_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("timed"),
        F.count(F.when(late_us > hour_us, 1)).alias("late_1h"),
        F.count(F.when(late_us > 24 * hour_us, 1)).alias("late_24h"),
        F.count(F.when(late_us < 0, 1)).alias("early"),
        F.max(F.floor(late_us / F.lit(1_000_000))).cast("long").alias("max_lateness_s")))


def find_unstored_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids on the raw topic that no stored document carries."""
    d = decoded_messages(spark, folder, keep=("broker_ts",)).where(F.col("event_id").isNotNull())
    per_id = d.groupBy("event_id").agg(F.count(F.lit(1)).alias("messages"),
                                       F.min("broker_ts").alias("first_broker_ts"),
                                       F.max("broker_ts").alias("last_broker_ts"))
    # Distinct ids collapse a replayed (hot) id map-side; the join reuses that partitioning.
    stored = read_table(spark, folder, "enriched_docs").select("event_id").where(F.col("event_id").isNotNull()).distinct()
    return per_id.join(stored, "event_id", "left_anti")


def store_vs_topic_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: messages with an event id, their distinct ids, and how many of those
    ids the store holds or lacks. Both sides are reduced to distinct ids before the join."""
    d = decoded_messages(spark, folder, keep=("broker_ts",)).where(F.col("event_id").isNotNull())
    per_day_id = d.groupBy(utc_date(F.col("broker_ts")).alias("broker_day"), "event_id").agg(
        F.count(F.lit(1)).alias("n"))
    stored = (read_table(spark, folder, "enriched_docs").where(F.col("event_id").isNotNull())
              .select("event_id").distinct().withColumn("stored", F.lit(True)))
    joined = per_day_id.join(stored, "event_id", "left")
    return joined.groupBy("broker_day").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("stored"), 1)).alias("stored_events"),
        F.count(F.when(F.col("stored").isNull(), 1)).alias("unstored_events"))
