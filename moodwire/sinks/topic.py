"""Publishing messages to a review topic: Kafka, or a folder of Parquet files standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import storage


def as_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed messages: a null key and the value as UTF-8 bytes."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.col(value_col).cast("binary").alias("value"))


def publish(values: DataFrame, location: str, fmt: str = "parquet", topic: str = "reviews_raw",
            options: dict | None = None, run_key: str | None = None, batch_id: int | None = None) -> str | None:
    """Publish one unkeyed message per row of ``values.value``.

    Kafka (``fmt="kafka"``, ``location`` = bootstrap servers) is at-least-once. The folder
    stand-in writes each publish to a new folder; with ``run_key`` and ``batch_id`` a replayed
    batch replaces its own earlier write. Returns the folder written, if any.
    """
    msgs = as_messages(values).withColumn("topic", F.lit(topic))
    if fmt == "text":  # one message value per line; values must not hold raw line breaks
        msgs = values.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        (msgs.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", location).option("topic", topic)
         .options(**(options or {})).save())
        return None
    if batch_id is not None:
        return storage.write_batch(msgs, location, run_key or "default", batch_id, fmt, **(options or {}))
    return storage.write_version(msgs, location, fmt, **(options or {}))


def read_published(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Messages of a folder topic written by ``publish``: every committed publish, and of
    per-batch publishes the newest attempt of each batch."""
    schema = "key binary, value binary, topic string"
    single = [p for p in [f"{location.rstrip('/')}/{v}" for v in storage.list_dirs(spark, location, "v")]
              if storage.is_committed(spark, p)]
    if fmt == "text":
        lines = spark.read.schema("value string").text([*single, *storage.committed_batch_paths(spark, location)])
        return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.lit(None).cast("string").alias("topic"))
    batches = storage.read_batches(spark, location, schema, fmt)
    return batches.unionByName(spark.read.format(fmt).schema(schema).load(single)) if single else batches
