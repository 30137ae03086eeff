"""The enriched document store: Parquet by default, or a connector format such as ``mongodb``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire import storage

ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType(), True)),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]


def append_batch(docs: DataFrame, root: str, run_key: str, batch_id: int, fmt: str = "parquet",
                 options: dict | None = None) -> str | None:
    """Append one enriched micro-batch. For Parquet a replayed batch replaces its own earlier
    write; a connector format appends (at-least-once)."""
    if fmt != "parquet":
        docs.write.format(fmt).mode("append").options(**(options or {})).save()
        return None
    return storage.write_batch(docs, root, run_key, batch_id, fmt, **(options or {}))


def read_store(spark: SparkSession, root: str, schema: T.StructType = ENRICHED_SCHEMA) -> DataFrame:
    """Everything appended batch by batch under ``root``."""
    return storage.read_batches(spark, root, schema)


def compact_store(spark: SparkSession, root: str, schema: T.StructType = ENRICHED_SCHEMA) -> dict:
    """Rewrite the store's many small batch files as few larger ones without changing its content.
    Returns the number of files that readers open before and after."""
    before = len(read_store(spark, root, schema).inputFiles())
    storage.compact_batches(spark, root, schema)
    return {"files_before": before, "files_after": len(read_store(spark, root, schema).inputFiles())}


def replace_store(docs: DataFrame, root: str) -> str:
    """Write ``docs`` as the new current version of a replaced store; readers of
    ``current_store`` switch at the job commit."""
    return storage.write_version(docs, root)


def current_store(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_current(spark, root)


def topic_values(docs: DataFrame) -> DataFrame:
    """The enriched topic's JSON objects: null fields omitted, never the store's ``_id``."""
    cols = [c for c in ENRICHED_COLUMNS if c in docs.columns]
    return docs.select(F.to_json(F.struct(*cols)).alias("value"))
