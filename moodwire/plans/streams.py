"""Streaming jobs run to completion over the raw topic table.

Each job starts its Structured Streaming query on ``<folder>/raw_messages.parquet`` from the
earliest offset with an ``availableNow`` trigger, waits for it, and returns what its sink
holds. Checkpoints and outputs go to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage
from moodwire.model.stored import DEFAULT_VERSION
from moodwire.plans.common import stored_model
from moodwire.session import new_run_dir
from moodwire.sinks import store as store_sink
from moodwire.sources.topic import read_topic_stream
from moodwire.streaming import enrich as E
from moodwire.streaming import stateful as ST
from moodwire.streaming.common import start
from moodwire.tables import table_path

SOURCE = {"starting_offsets": "earliest"}


def run_to_end(q: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def source_event_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    d = new_run_dir(spark, "source_stream")
    msgs = read_topic_stream(spark, table_path(folder, "raw_messages"), **SOURCE).select("partition", "offset", "value")
    run_to_end(start(msgs, d + "/checkpoint", ST.WriteBatches(d + "/out", d + "/checkpoint"), "append", True))
    return storage.read_batches(spark, d + "/out", "partition int, offset bigint, value binary, batch_id bigint").drop("batch_id")


def _enrichment(spark: SparkSession, folder: str, job: str, topic: bool, version: str = DEFAULT_VERSION,
                on_error: str = "fail", max_per_trigger: int | None = None) -> str:
    d = new_run_dir(spark, job)
    q = E.start_enrichment(spark, table_path(folder, "raw_messages"), stored_model(spark, folder, version),
                           d + "/checkpoint", d + "/store", d + "/enriched_topic" if topic else None,
                           d + "/metrics", max_per_trigger=max_per_trigger, on_error=on_error,
                           available_now=True, **SOURCE)
    run_to_end(q)
    return d


def stream_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    d = _enrichment(spark, folder, "stream_enrich", topic=False)
    return store_sink.read_store(spark, d + "/store")


def stream_enrich_to_store_and_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    d = _enrichment(spark, folder, "stream_store_and_topic", topic=True)
    return store_sink.read_store(spark, d + "/store")


def stream_fan_out_job(spark: SparkSession, folder: str) -> DataFrame:
    d = _enrichment(spark, folder, "stream_fan_out", topic=True)
    return E.read_enriched_topic(spark, d + "/enriched_topic")


def count_written_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    d = _enrichment(spark, folder, "stream_metrics", topic=True)
    return E.read_metrics(spark, d + "/metrics")


def stream_quarantine_invalid_events_job(spark: SparkSession, folder: str) -> DataFrame:
    d = new_run_dir(spark, "stream_quarantine")
    run_to_end(ST.start_quarantine_split(spark, table_path(folder, "raw_messages"), d + "/valid", d + "/quarantine",
                                         d + "/checkpoint", available_now=True, **SOURCE))
    return storage.read_batches(spark, d + "/quarantine", "msg_id bigint, value string, errors array<string>")


def stream_dedupe_events_job(spark: SparkSession, folder: str) -> DataFrame:
    d = new_run_dir(spark, "stream_dedupe")
    run_to_end(ST.start_dedupe_events(spark, table_path(folder, "raw_messages"), d + "/out", d + "/checkpoint",
                                      available_now=True, **SOURCE))
    schema = "event_id string, customer_id string, text string, channel string, timestamp_utc string, batch_id bigint"
    return storage.read_batches(spark, d + "/out", schema).drop("batch_id")


def stream_sentiment_counts_by_hour_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    d = new_run_dir(spark, "stream_hourly_counts")
    run_to_end(ST.start_sentiment_counts_by_hour(spark, table_path(folder, "raw_messages"), stored_model(spark, folder, version),
                                                 d + "/result", d + "/checkpoint", available_now=True, **SOURCE))
    return storage.read_current(spark, d + "/result")


def stream_customer_sentiment_totals_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    d = new_run_dir(spark, "stream_customer_totals")
    run_to_end(ST.start_customer_sentiment_totals(spark, table_path(folder, "raw_messages"), stored_model(spark, folder, version),
                                                  d + "/updates", d + "/checkpoint", available_now=True, **SOURCE))
    return ST.customer_totals(spark, d + "/updates")


def stream_windowed_sentiment_watermark_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION,
                                            topic: str | None = None) -> DataFrame:
    """Label counts per hour of event time. ``topic`` is a folder read file by file as the files
    arrived (default: the raw messages, all at once), so that the watermark moves on in between."""
    d = new_run_dir(spark, "stream_windowed")
    run_to_end(ST.start_windowed_sentiment(spark, topic or table_path(folder, "raw_messages"), stored_model(spark, folder, version),
                                           d + "/out", d + "/checkpoint", available_now=True,
                                           max_per_trigger=1 if topic else None, **SOURCE))
    schema = "window_start timestamp, window_end timestamp, sentiment_label string, events bigint, batch_id bigint"
    return storage.read_batches(spark, d + "/out", schema).drop("batch_id")
