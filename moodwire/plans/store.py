"""Jobs that fill, publish or rewrite the enriched document store."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.model.stored import DEFAULT_VERSION, StoredModel, score
from moodwire.operators.enrich import ENRICHED_FIELDS, enrich_events
from moodwire.operators.events import decode_events
from moodwire.plans.common import enriched_messages, stored_model
from moodwire.plans.intake import review_events
from moodwire.plans.topic import dedupe_raw_events_job, first_deliveries
from moodwire.session import new_run_dir
from moodwire.sinks import store as store_sink
from moodwire.sinks import topic as topic_sink
from moodwire.sources.topic import read_topic_history
from moodwire.tables import read_spread, table_path

PREDICTION = ["sentiment_label", "sentiment_score", "confidence", "model_version"]


def enrich_events_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return enriched_messages(spark, folder, version).select("msg_id", *ENRICHED_FIELDS)


def backfill_store_from_history(spark: SparkSession, topic_location: str, model_tables: str, store_root: str,
                                version: str = DEFAULT_VERSION, fmt: str = "parquet") -> str:
    """Replay the topic from its earliest to its latest offset as one bounded batch, enrich every
    message and write the result as the new version of the store (a rerun replaces, never adds)."""
    msgs = read_topic_history(spark, topic_location, fmt, keep=())
    docs = enrich_events(decode_events(msgs, keep=[]), stored_model(spark, model_tables, version))
    return store_sink.replace_store(docs.select(*ENRICHED_FIELDS), store_root)


def backfill_store_from_history_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    root = new_run_dir(spark, "backfilled_store")
    backfill_store_from_history(spark, table_path(folder, "raw_messages"), folder, root, version)
    return store_sink.current_store(spark, root)


def rescore_enriched_store(docs: DataFrame, model, store_root: str) -> str:
    """Replace the four prediction fields of every stored document (error fallbacks included)
    and write the store as a new version; nothing is added, dropped or merged."""
    rescored = score(docs.drop(*PREDICTION), model, keep_p_pos=False).select(*docs.columns)
    return store_sink.replace_store(rescored, store_root)


def rescore_enriched_store_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    root = new_run_dir(spark, "rescored_store")
    rescore_enriched_store(read_spread(spark, folder, "enriched_docs"), stored_model(spark, folder, version), root)
    return store_sink.current_store(spark, root).select("_id", "event_id", *PREDICTION)


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per group of copies (equal in every field but _id and stored_at, nulls equal):
    the earliest write (ties: smaller _id), with ``copies`` the group size. The metadata map
    is compared as its sorted entries. Aggregated map-side, so a large group costs one row per
    task before the shuffle."""
    fields = [c for c in docs.columns if c not in ("_id", "stored_at")]
    keys = [F.array_sort(F.map_entries("metadata")).alias("__k_metadata") if c == "metadata" else F.col(c)
            for c in fields]
    order = F.struct("stored_at", "_id")
    kept = F.min_by(F.struct(*[F.col(c) for c in docs.columns]), order)
    return docs.groupBy(*keys).agg(kept.alias("d"), F.count(F.lit(1)).alias("copies")).select("d.*", "copies")


def dedupe_enriched_store_job(spark: SparkSession, folder: str) -> DataFrame:
    groups = copy_groups(read_spread(spark, folder, "enriched_docs"))
    root = new_run_dir(spark, "deduplicated_store")
    store_sink.replace_store(groups, root)
    return store_sink.current_store(spark, root).select(
        "_id", "event_id", "sentiment_label", "model_version", "stored_at", "copies")


def repair_enriched_store(docs: DataFrame, messages: DataFrame, model: StoredModel, store_root: str) -> DataFrame:
    """Mend what failures left in a store, write it as the new version and return it with each document's ``action``.

    Copies from replayed batches go, except the first. Documents whose scoring failed are scored
    again (rescored), others stay (kept), and an event that no document carries is enriched and
    added (added). ``messages`` holds one row per event id, as ``first_deliveries`` gives.
    """
    kept = copy_groups(docs).select(*ENRICHED_FIELDS)
    failed = F.col("model_version") == "error"
    rescored = score(kept.where(failed).drop(*PREDICTION), model, keep_p_pos=False).withColumn("action", F.lit("rescored"))
    stored = docs.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    added = enrich_events(messages.join(stored, "event_id", "left_anti"), model).withColumn("action", F.lit("added"))
    parts = [kept.where(~failed).withColumn("action", F.lit("kept")), rescored, added]
    whole = reduce(DataFrame.unionByName, [p.select(*ENRICHED_FIELDS, "action") for p in parts])
    return docs.sparkSession.read.parquet(store_sink.replace_store(whole, store_root))


def repair_enriched_store_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    root = new_run_dir(spark, "repaired_store")
    repaired = repair_enriched_store(read_spread(spark, folder, "enriched_docs"), first_deliveries(spark, folder),
                                     stored_model(spark, folder, version), root)
    print("documents per action:", {r["action"]: r["count"] for r in repaired.groupBy("action").count().collect()}, file=sys.stderr)
    return repaired


def upsert_enriched_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge on event_id: every batch row (origin batch), plus every store row whose event_id is
    null or absent from the batch (origin store). The batch must hold each event_id once."""
    cols = ["event_id", "customer_id", "text", "channel", "timestamp_utc", *PREDICTION]
    # Rows without an id match nothing; kept out of the join, they do not meet in one task.
    with_id = store.where(F.col("event_id").isNotNull()).join(batch.select("event_id"), "event_id", "left_anti")
    kept = with_id.unionByName(store.where(F.col("event_id").isNull()))
    return (batch.select(*cols, F.lit("batch").alias("origin"))
            .unionByName(kept.select(*cols, F.lit("store").alias("origin"))))


def upsert_enriched_store_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    batch = enrich_events(dedupe_raw_events_job(spark, folder), stored_model(spark, folder, version))
    merged = upsert_enriched_store(read_spread(spark, folder, "enriched_docs"), batch)
    root = new_run_dir(spark, "upserted_store")
    store_sink.replace_store(merged, root)
    return store_sink.current_store(spark, root)


def enrich_review_table(spark: SparkSession, reviews: DataFrame, model_tables: str, store_root: str,
                        version: str = DEFAULT_VERSION, seed: int = 0) -> str:
    """Batch intake and enrichment: clean, fill and wrap review rows, score the stripped text
    and write the enriched events as a new version of the store."""
    events = review_events(reviews, "row_id", seed)
    docs = enrich_events(events, stored_model(spark, model_tables, version))
    return store_sink.replace_store(docs.select(*ENRICHED_FIELDS), store_root)


def enrich_review_table_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    root = new_run_dir(spark, "review_store")
    enrich_review_table(spark, read_spread(spark, folder, "review_rows"), folder, root, version)
    return store_sink.current_store(spark, root)


def sink_enriched_topic(docs: DataFrame, topic_location: str, fmt: str = "parquet",
                        topic: str = "reviews_enriched") -> str | None:
    """Publish stored documents as unkeyed JSON messages, null fields omitted, without the
    store's _id or write time."""
    return topic_sink.publish(store_sink.topic_values(docs), topic_location, fmt, topic)


def sink_enriched_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored document and return the messages as read back from the topic."""
    location = new_run_dir(spark, "enriched_topic")
    sink_enriched_topic(read_spread(spark, folder, "enriched_docs"), location)
    return topic_sink.read_published(spark, location).select("key", F.col("value").cast("string").alias("value"))
