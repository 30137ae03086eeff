"""Streaming jobs that keep state: de-duplication and running sentiment counts, plus the
stateless quarantine split.

State lives in the state store (RocksDB is recommended for large key sets: set
``spark.sql.streaming.stateStore.providerClass`` before the first run). Outputs are written
per micro-batch with the batch number, so a replay replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.timestamps import utc_hour
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage
from moodwire.model.stored import StoredModel
from moodwire.operators.enrich import enrich_events
from moodwire.operators.validate import validate_raw_events
from moodwire.streaming.common import RunKey, start, starting_offsets_for
from moodwire.streaming.enrich import raw_event_stream


class WriteBatches:
    """foreachBatch: write each non-empty micro-batch (with its batch number) under ``root``."""

    def __init__(self, root: str, checkpoint: str, transform=None):
        self.root, self.key, self.transform = root, RunKey(checkpoint), transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        out = self.transform(batch) if self.transform else batch
        storage.write_batch(out.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.root,
                            self.key.get(batch.sparkSession), batch_id)


class ReplaceResult:
    """foreachBatch for complete-mode aggregates: each batch's full result becomes the new
    version of the result table.

    The result is one file, gathered by a shuffle: ``coalesce`` would run every partition of the aggregate in one task.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch.repartition(1), self.root)


def _resume(spark: SparkSession, checkpoint: str, source: dict) -> dict:
    return {**source, "starting_offsets": starting_offsets_for(spark, checkpoint, source.get("starting_offsets", "latest"), source.get("fmt", "parquet"))}


def valid_enriched_stream(spark: SparkSession, topic_location: str, model: StoredModel, **source) -> DataFrame:
    return enrich_events(validate_raw_events(raw_event_stream(spark, topic_location, **source)).where(F.col("is_valid")), model)


def start_sentiment_counts_by_hour(spark: SparkSession, topic_location: str, model: StoredModel, result_root: str,
                                   checkpoint: str, available_now: bool = False, **source) -> StreamingQuery:
    """Running counts per (event-time hour, label) over valid events; no event is dropped for
    being late, so state is one row per hour and label, and each batch rewrites the result."""
    source = _resume(spark, checkpoint, source)
    ev = valid_enriched_stream(spark, topic_location, model, **source)
    counts = ev.groupBy(utc_hour(F.col("event_time")).alias("hour"), "sentiment_label").agg(
        F.count(F.lit(1)).alias("events"))
    return start(counts, checkpoint, ReplaceResult(result_root), "complete", available_now)


def start_customer_sentiment_totals(spark: SparkSession, topic_location: str, model: StoredModel, updates_root: str,
                                    checkpoint: str, available_now: bool = False, **source) -> StreamingQuery:
    """Per-customer running totals (update mode: each batch emits only the customers it
    changed). ``customer_totals`` folds the updates into the current totals."""
    source = _resume(spark, checkpoint, source)
    ev = enrich_events(raw_event_stream(spark, topic_location, **source), model).where(F.col("customer_id").isNotNull())

    def n(label: str):
        return F.count(F.when(F.col("sentiment_label") == label, 1)).alias(label)

    totals = ev.groupBy("customer_id").agg(n("positive"), n("neutral"), n("negative"), F.count(F.lit(1)).alias("total"))
    return start(totals, checkpoint, WriteBatches(updates_root, checkpoint), "update", available_now)


TOTALS_SCHEMA = "customer_id string, positive bigint, neutral bigint, negative bigint, total bigint, batch_id bigint"


def _latest_run(spark: SparkSession, updates_root: str) -> str | None:
    """The run (checkpoint) whose newest committed batch was written last."""
    best, best_t = None, -1
    for run_dir in storage.list_dirs(spark, updates_root, "run="):
        run = run_dir.split("=", 1)[1]
        paths = storage.committed_batch_paths(spark, updates_root, run)
        if paths:
            t = max(storage.modified_at(spark, p) for p in paths)
            if t > best_t:
                best, best_t = run, t
    return best


def _fold(spark: SparkSession, updates_root: str, run: str) -> tuple[DataFrame, int]:
    """Current totals of one run: its newest snapshot plus the update batches after it; and the
    last batch number covered."""
    snap_root = f"{updates_root.rstrip('/')}/snapshots/run={run}"
    snap = storage.current_version(spark, snap_root)
    upto = -1
    parts = []
    if snap is not None:
        snap_df = spark.read.parquet(snap)
        m = snap_df.agg(F.max("batch_id")).first()[0]
        upto = -1 if m is None else int(m)
        parts.append(snap_df)
    paths = storage.committed_batch_paths(spark, updates_root, run)
    newer = [p for p, b in zip(paths, storage.batch_ids_of(paths)) if b > upto]
    if newer:
        parts.append(spark.read.schema(TOTALS_SCHEMA).parquet(*newer))
    if not parts:
        return spark.createDataFrame([], TOTALS_SCHEMA), upto
    ups = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    last = F.max_by(F.struct("positive", "neutral", "negative", "total", "batch_id"), "batch_id")
    folded = ups.groupBy("customer_id").agg(last.alias("t")).select("customer_id", "t.*")
    return folded, max([upto] + storage.batch_ids_of(newer))


def customer_totals(spark: SparkSession, updates_root: str) -> DataFrame:
    """The latest totals of every customer, from the most recent run: its newest compacted
    snapshot plus only the update batches written after it."""
    run = _latest_run(spark, updates_root)
    if run is None:
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("batch_id")
    return _fold(spark, updates_root, run)[0].drop("batch_id")


def compact_customer_totals(spark: SparkSession, updates_root: str) -> str | None:
    """Fold the most recent run's updates into a new snapshot, so readers stop re-reading the
    update history. Safe while the stream runs: batches after the snapshot are still read."""
    run = _latest_run(spark, updates_root)
    if run is None:
        return None
    folded, _ = _fold(spark, updates_root, run)
    return storage.write_version(folded, f"{updates_root.rstrip('/')}/snapshots/run={run}")


def start_dedupe_events(spark: SparkSession, topic_location: str, out_root: str, checkpoint: str,
                        watermark_delay: str | None = None, available_now: bool = False, **source) -> StreamingQuery:
    """Drop repeated deliveries of an event id. Without ``watermark_delay`` every id seen is
    remembered (exact; state grows with distinct ids). With it, ids are remembered only that
    long past the broker-time watermark (``dropDuplicatesWithinWatermark``)."""
    source = _resume(spark, checkpoint, source)
    ev = raw_event_stream(spark, topic_location, keep=("broker_ts",), **source).where(F.col("event_id").isNotNull())
    if watermark_delay:
        ev = ev.withWatermark("broker_ts", watermark_delay).dropDuplicatesWithinWatermark(["event_id"])
    else:
        ev = ev.dropDuplicates(["event_id"])
    ev = ev.select("event_id", "customer_id", "text", "channel", "timestamp_utc")
    return start(ev, checkpoint, WriteBatches(out_root, checkpoint), "append", available_now)


def start_windowed_sentiment(spark: SparkSession, topic_location: str, model: StoredModel, out_root: str,
                             checkpoint: str, window: str = "1 hour", watermark_delay: str = "2 hours",
                             available_now: bool = False, **source) -> StreamingQuery:
    """Label counts per event-time window, emitted once the watermark passes the window's end;
    events older than the watermark when they arrive are dropped (bounded state)."""
    source = _resume(spark, checkpoint, source)
    ev = valid_enriched_stream(spark, topic_location, model, **source)
    counts = (ev.withWatermark("event_time", watermark_delay)
              .groupBy(F.window("event_time", window).alias("w"), "sentiment_label")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "sentiment_label", "events"))
    return start(counts, checkpoint, WriteBatches(out_root, checkpoint), "append", available_now)


def start_quarantine_split(spark: SparkSession, topic_location: str, valid_root: str, quarantine_root: str,
                           checkpoint: str, available_now: bool = False, **source) -> StreamingQuery:
    """Validate messages as they arrive; valid events go to one table, invalid messages (raw
    value as text, errors) to the quarantine. Each message's side depends on it alone."""
    source = _resume(spark, checkpoint, source)
    key = RunKey(checkpoint)
    ev = validate_raw_events(raw_event_stream(spark, topic_location, keep=("msg_id", "value"), **source))

    def split(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        run = key.get(batch.sparkSession)
        batch = batch.persist()
        try:
            storage.write_batch(batch.where(F.col("is_valid")).drop("errors", "is_valid", "value"), valid_root, run, batch_id)
            storage.write_batch(batch.where(~F.col("is_valid")).select(
                "msg_id", F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "errors"), quarantine_root, run, batch_id)
        finally:
            batch.unpersist()

    return start(ev, checkpoint, split, "append", available_now)
