"""Pieces shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_key(spark: SparkSession, checkpoint: str) -> str:
    """The query id Spark keeps in ``<checkpoint>/metadata``: the same across restarts on one
    checkpoint, new for a new checkpoint."""
    from moodwire import storage

    metadata = f"{checkpoint.rstrip('/')}/metadata"
    if storage.exists(spark, metadata):
        return json.loads(spark.read.text(metadata).first()[0])["id"]  # an unreadable id must not pass for a new run
    return hashlib.md5(checkpoint.encode("utf-8")).hexdigest()


class RunKey:
    """Looks the run key up once, at the first micro-batch (the metadata exists by then)."""

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint
        self.value: str | None = None

    def get(self, spark: SparkSession) -> str:
        if self.value is None:
            self.value = run_key(spark, self.checkpoint)
        return self.value


def starting_offsets_for(spark: SparkSession, checkpoint: str, starting_offsets: str,
                         fmt: str = "parquet") -> str | datetime:
    """The starting position to ask the source for, the same at every restart.

    Kafka keeps its own positions. For a folder topic, ``latest`` becomes the time of the first
    start, kept in the checkpoint folder: a restart then reads the files that arrived while the
    query was stopped, and never older ones, even if no micro-batch had finished before.
    """
    from moodwire import storage

    if fmt == "kafka" or starting_offsets != "latest":
        return starting_offsets
    now = datetime.now(timezone.utc).isoformat()
    return datetime.fromisoformat(storage.remember(spark, f"{checkpoint.rstrip('/')}/started_at", now))


def require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return checkpoint


def start(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "append",
          available_now: bool = False, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``batch_fn`` (foreachBatch) on ``checkpoint``. The default trigger
    runs a micro-batch as soon as the previous one ends; ``available_now`` processes what is
    there (in as many batches as the source's per-trigger cap gives) and stops."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", require_checkpoint(checkpoint))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.foreachBatch(batch_fn).start()
