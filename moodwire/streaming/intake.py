"""Publishing reviews continuously as review CSV files land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.events import RAW_EVENT_FIELDS, encode_json
from moodwire.plans.intake import review_events
from moodwire.sinks import topic as topic_sink
from moodwire.sources.reviews import csv_file_stream, read_review_csv
from moodwire.streaming.common import RunKey, start


def start_reviews_to_raw_topic(spark: SparkSession, landing_folder: str, topic_location: str, checkpoint: str,
                               fmt: str = "parquet", topic: str = "reviews_raw", seed: int = 0,
                               max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Each landed review is cleaned, filled, wrapped and published once; every file is read by
    its own header. Event ids derive from the run key and row id, so a replayed batch republishes
    identical events into its own batch folder, which replaces the earlier write."""
    key = RunKey(checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.collect()]  # paths only
        if not files:
            return
        run = key.get(batch.sparkSession)
        # Reviews without a row_id are keyed by batch number and position in the batch, which a
        # replay of the same files reproduces.
        keyed = read_review_csv(batch.sparkSession, files).withColumn("__key", F.coalesce(
            F.col("row_id").cast("string"), F.concat_ws(":", F.lit(str(batch_id)), F.monotonically_increasing_id().cast("string"))))
        events = review_events(keyed, "__key", seed, run_id=run)
        topic_sink.publish(encode_json(events, RAW_EVENT_FIELDS), topic_location, fmt, topic, run_key=run, batch_id=batch_id)

    return start(csv_file_stream(spark, landing_folder, max_files_per_trigger), checkpoint, publish, "append", available_now)
