"""Stateless enrichment of the raw topic: score each micro-batch once, write the store, then
republish it on the enriched topic, and record rows written per batch and sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage
from moodwire.model.stored import StoredModel
from moodwire.model.train import SentimentModel
from moodwire.operators.enrich import ENRICHED_FIELDS, enrich_events
from moodwire.operators.events import decode_events
from moodwire.sinks import store as store_sink
from moodwire.sinks import topic as topic_sink
from moodwire.sources.topic import read_topic_stream
from moodwire.streaming.common import RunKey, require_checkpoint, start, starting_offsets_for
from moodwire.tables import spread

METRICS_SCHEMA = "batch_id bigint, sink string, rows bigint"


# What scores the stream: a stored model, a trained one, or any function that appends the four
# prediction fields to events, such as ``enrich_with_external_scorer`` with its scorer filled in.
Scorer = StoredModel | SentimentModel | Callable[[DataFrame], DataFrame]


def scored_by(scorer: Scorer, events: DataFrame) -> DataFrame:
    """The enriched fields of every event."""
    if isinstance(scorer, StoredModel):
        scored = enrich_events(events, scorer)
    else:
        scored = scorer.score(events) if isinstance(scorer, SentimentModel) else scorer(events)
    return scored.select(*ENRICHED_FIELDS)


class SinkFailed(RuntimeError):
    """At least one sink failed for a micro-batch (all sinks were tried first)."""


class EnrichBatch:
    """The foreachBatch function: score once (persisted), then each sink in turn.

    Every sink is tried even if an earlier one failed. With ``on_error="fail"`` the batch then
    raises, the query stops and a restart replays the batch (file sinks replace their own
    earlier write of it). With ``"continue"`` the stream goes on: what the sink refused is kept,
    with its predictions, in the folder ``owed`` until ``deliver_owed`` gets it through.
    """

    def __init__(self, model: Scorer, checkpoint: str, store_root: str | None,
                 topic_location: str | None = None, metrics_root: str | None = None, on_error: str = "fail",
                 store_fmt: str = "parquet", topic_fmt: str = "parquet", topic: str = "reviews_enriched",
                 store_options: dict | None = None, topic_options: dict | None = None, owed: str | None = None):
        if on_error not in ("fail", "continue"):
            raise ValueError("on_error is 'fail' or 'continue'")
        self.model = model
        self.key = RunKey(checkpoint)
        self.store_root, self.topic_location, self.metrics_root = store_root, topic_location, metrics_root
        self.on_error = on_error
        self.store_fmt, self.topic_fmt, self.topic = store_fmt, topic_fmt, topic
        self.store_options, self.topic_options = store_options, topic_options
        self.owed = owed or f"{checkpoint.rstrip('/')}/owed"

    def sinks(self, enriched: DataFrame, run: str, batch_id: int):
        if self.store_root is not None or self.store_fmt != "parquet":
            yield "store", lambda: store_sink.append_batch(enriched, self.store_root, run, batch_id,
                                                          self.store_fmt, self.store_options)
        if self.topic_location is not None:
            yield "topic", lambda: topic_sink.publish(store_sink.topic_values(enriched), self.topic_location,
                                                      self.topic_fmt, self.topic, self.topic_options, run, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enriched = scored_by(self.model, spread(batch)).persist()
        failures, written = [], []
        try:
            rows = enriched.count()  # also tells an empty batch, without dealing the messages out twice
            if not rows:
                return
            run = self.key.get(spark)
            for name, write in self.sinks(enriched, run, batch_id):
                try:
                    write()
                    written.append((int(batch_id), name, int(rows)))
                except Exception as e:  # every sink is tried before the batch fails
                    failures.append((name, e))
                    if self.on_error == "continue":  # if this fails too, the batch does, and nothing is lost
                        storage.write_batch(enriched, f"{self.owed}/sink={name}", run, batch_id)
        finally:
            enriched.unpersist()
        if self.metrics_root and written:
            storage.write_batch(spark.createDataFrame(written, METRICS_SCHEMA).coalesce(1), self.metrics_root, run, batch_id)
        if failures and self.on_error == "fail":
            raise SinkFailed(f"batch {batch_id}: sinks failed: {[n for n, _ in failures]}") from failures[0][1]


    def deliver_owed(self, spark: SparkSession) -> dict[str, dict[str, int]]:
        """Write every batch that a sink still lacks; the batches and rows delivered, and the batches still owed, per sink.

        A batch goes out under its own run and number, so a file sink that already has it (an
        earlier delivery stopped before noting it) replaces it. What a sink refuses again stays owed.
        """
        report = {}
        for folder in storage.list_dirs(spark, self.owed, "sink="):
            sink = folder.removeprefix("sink=")
            done = {"batches": 0, "rows": 0, "still_owed": 0}
            for path in storage.committed_batch_paths(spark, f"{self.owed}/{folder}"):
                if storage.exists(spark, path + ".delivered"):
                    continue
                run, batch_id = path.split("/run=")[-1].split("/")[0], storage.batch_ids_of([path])[0]
                enriched = spark.read.schema(store_sink.ENRICHED_SCHEMA).parquet(path)
                try:
                    dict(self.sinks(enriched, run, batch_id))[sink]()
                except Exception:
                    done["still_owed"] += 1
                    continue
                storage.remember(spark, path + ".delivered", "delivered")
                done["batches"] += 1
                done["rows"] += enriched.count()
            report[sink] = done
        return report


def raw_event_stream(spark: SparkSession, topic_location: str, fmt: str = "parquet", starting_offsets: str = "latest",
                     max_per_trigger: int | None = None, options: dict | None = None,
                     keep: tuple[str, ...] = (), topic: str = "reviews_raw") -> DataFrame:
    """The raw topic as a stream of decoded events (the fixed event schema)."""
    msgs = read_topic_stream(spark, topic_location, fmt, topic, starting_offsets=starting_offsets,
                             max_per_trigger=max_per_trigger, options=options, keep=keep)
    if fmt != "kafka":  # a micro-batch of few files would keep only as many cores busy with scoring
        msgs = msgs.repartition(spark.sparkContext.defaultParallelism)
    return decode_events(msgs, keep=list(dict.fromkeys(keep)), value_col="value")


def start_enrichment(spark: SparkSession, topic_location: str, model: Scorer, checkpoint: str,
                     store_root: str | None, enriched_topic: str | None = None, metrics_root: str | None = None,
                     fmt: str = "parquet", starting_offsets: str = "latest", max_per_trigger: int | None = None,
                     on_error: str = "fail", available_now: bool = False, source_options: dict | None = None,
                     raw_topic: str = "reviews_raw", **sink_options) -> StreamingQuery:
    """Consume the raw topic, enrich every micro-batch once and write it to the store and,
    if given, the enriched topic. Returns the running query.

    With ``on_error="continue"`` a start first delivers what a sink still lacks from earlier runs.

    ``sink_options`` go to ``EnrichBatch``. Unless ``topic_fmt`` says otherwise, events read from
    Kafka are also republished there."""
    sink_options = {"topic_fmt": "kafka" if fmt == "kafka" else "parquet", **sink_options}
    starting_offsets = starting_offsets_for(spark, require_checkpoint(checkpoint), starting_offsets, fmt)
    stream = raw_event_stream(spark, topic_location, fmt, starting_offsets, max_per_trigger, source_options, topic=raw_topic)
    fn = EnrichBatch(model, checkpoint, store_root, enriched_topic, metrics_root, on_error, **sink_options)
    if on_error == "continue":
        fn.deliver_owed(spark)
    return start(stream, checkpoint, fn, "append", available_now, name=None)


def read_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    """Rows written per (batch_id, sink), one table over all runs of the job."""
    return storage.read_batches(spark, metrics_root, METRICS_SCHEMA)


def read_enriched_topic(spark: SparkSession, location: str) -> DataFrame:
    """Messages of the enriched topic decoded back into the enriched fields."""
    msgs = topic_sink.read_published(spark, location)
    return msgs.select(F.from_json(F.col("value").cast("string"), store_sink.ENRICHED_SCHEMA).alias("j")).select("j.*")
