"""Review topics as Spark tables and streams.

A topic is a Kafka topic (``fmt="kafka"``, connector on the classpath), a folder of Parquet
files standing in for one, each row one message with the columns of the Kafka source (topic,
partition, offset, broker time, key, value), or a folder of text files with one message value
per line (``fmt="text"``, e.g. JSON lines). Both give the same columns:
``topic, partition, offset, broker_ts, key, value``; a column a stand-in file lacks is null.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("topic", "partition", "offset", "broker_ts", "key", "value")
TOPIC_SCHEMA = ("msg_id bigint, topic string, partition int, offset bigint, broker_ts timestamp, "
                "key binary, value binary")


def _normalise(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = set(df.columns)
    if "timestamp" in cols and "broker_ts" not in cols:
        df = df.withColumnRenamed("timestamp", "broker_ts")
        cols = set(df.columns)
    types = {"topic": "string", "partition": "int", "offset": "bigint", "broker_ts": "timestamp",
             "key": "binary", "value": "binary"}
    out = [(F.col(c) if c in cols else F.lit(None)).cast(types[c]).alias(c) for c in TOPIC_COLUMNS]
    return df.select(*[F.col(c) for c in extra if c in cols and c not in TOPIC_COLUMNS], *out)


def _kafka_options(servers: str, topic: str, options: dict | None) -> dict:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, **(options or {})}


def stream_path(spark: SparkSession, location: str) -> str:
    """The file stream source watches folders; a single file is watched through a one-file glob."""
    from moodwire import storage

    if storage.is_file(spark, location):
        return location[:-1] + "[" + location[-1] + "]"
    return location


def read_topic_history(spark: SparkSession, location: str, fmt: str = "parquet", topic: str = "reviews_raw",
                       options: dict | None = None, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Every message from the earliest to the latest offset, as a bounded table. Values are
    unchanged bytes; repeated, malformed and identical messages all stay."""
    if fmt == "kafka":
        df = (spark.read.format("kafka")
              .options(**_kafka_options(location, topic, options))
              .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        return _normalise(df)
    if fmt == "text":
        return _normalise(spark.read.options(**(options or {})).text(location))
    return _normalise(spark.read.format(fmt).options(**(options or {})).load(location), keep)


def read_topic_stream(spark: SparkSession, location: str, fmt: str = "parquet", topic: str = "reviews_raw",
                      starting_offsets: str | datetime = "latest", max_per_trigger: int | None = None,
                      options: dict | None = None, schema: str = TOPIC_SCHEMA,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """The topic as an unbounded stream of messages.

    ``starting_offsets`` is ``latest`` (only messages that arrive after the query is defined)
    or ``earliest``, or for a folder the time after which files count; a restarted query continues from its checkpoint either way. For Kafka,
    ``max_per_trigger`` caps offsets per micro-batch; for a folder, files per micro-batch.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").options(**_kafka_options(location, topic, options))
                  .option("startingOffsets", starting_offsets))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return _normalise(reader.load())
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "text":  # a text topic is one message value per line
        reader = reader.schema(schema)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.load(stream_path(spark, location))
    if starting_offsets == "latest":
        starting_offsets = datetime.now(timezone.utc)
    if isinstance(starting_offsets, datetime):
        df = df.where(F.col("_metadata.file_modification_time") > F.lit(starting_offsets))
    elif starting_offsets != "earliest":
        raise ValueError("starting_offsets is 'latest' or 'earliest'")
    return _normalise(df, keep)
