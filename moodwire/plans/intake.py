"""Intake jobs: labelled corpus to sample CSV, review tables to raw events and the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.text import strip_ws
from moodwire.operators.corpus import corpus_label_balance, number_copies, parse_labeled_lines, sample_fixed_size
from moodwire.operators.events import (RAW_EVENT_FIELDS, build_events, clean_review_text, decode_events,
                                       encode_json, fill_channel, fill_customer_id, DEFAULT_SOURCE)
from moodwire.plans.common import parsed_corpus
from moodwire.session import new_run_dir
from moodwire.sinks import csv as csv_sink
from moodwire.sinks import topic as topic_sink
from moodwire.sources.corpus import read_corpus, read_corpus_table, scan_labeled_text
from moodwire.sources.reviews import read_review_csv
from moodwire.tables import read_spread, read_table, table_path

DEFAULT_SAMPLE_N = 50_000


# ---- corpus -------------------------------------------------------------------------------

def scan_labeled_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_labeled_text(read_corpus_table(spark, table_path(folder, "corpus_lines")))


def parse_labeled_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_corpus(spark, folder).select("line_id", "text", "label")


def corpus_label_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_label_balance(read_spread(spark, folder, "corpus_lines"))


def sample_fixed_size_job(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE_N, seed: int = 0) -> DataFrame:
    return sample_fixed_size(parsed_corpus(spark, folder), n, seed).select("line_id", "text", "label")


def corpus_to_sample_csv(spark: SparkSession, corpus_path: str, out_root: str, n: int = DEFAULT_SAMPLE_N,
                         seed: int = 0, corpus_format: str = "parquet") -> tuple[str, int]:
    """Read the corpus (a missing path is an error), parse, sample exactly min(n, rows) and
    write the ``text,label`` CSV as the new version of ``out_root``. Returns (folder, rows)."""
    lines = read_corpus(spark, corpus_path, corpus_format).select("line_id", "line")
    from moodwire.operators.corpus import decode_lines

    sample = sample_fixed_size(parse_labeled_lines(decode_lines(lines)), n, seed)
    path = csv_sink.write_labeled_csv(sample, out_root)
    written = spark.read.options(**{"header": "true", "multiLine": "true", "escape": '"'}).csv(path).count()
    return path, written


def corpus_to_sample_csv_job(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE_N, seed: int = 0) -> DataFrame:
    root = new_run_dir(spark, "sample_csv")
    corpus_to_sample_csv(spark, table_path(folder, "corpus_lines"), root, n, seed)
    return csv_sink.read_labeled_csv(spark, root)


def sink_sample_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "labeled_csv")
    csv_sink.write_labeled_csv(parsed_corpus(spark, folder), root)
    return csv_sink.read_labeled_csv(spark, root)


# ---- reviews to events --------------------------------------------------------------------

def clean_review_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_review_text(read_spread(spark, folder, "review_rows")).select("row_id", "text", "customer_id", "channel")


def fill_customer_id_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    rows = read_table(spark, folder, "review_rows")
    return fill_customer_id(rows, "row_id", seed, flag="was_filled").select("row_id", "customer_id", "was_filled")


def fill_channel_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    rows = read_table(spark, folder, "review_rows")
    return fill_channel(rows, "row_id", seed, flag="was_filled").select("row_id", "channel", "was_filled")


def review_events(reviews: DataFrame, key: str = "row_id", seed: int = 0, run_id: str | None = None,
                  source: str = DEFAULT_SOURCE) -> DataFrame:
    """clean -> fill customer -> fill channel -> build: the six-field events of a review table."""
    filled = fill_channel(fill_customer_id(clean_review_text(reviews), key, seed), key, seed)
    return build_events(filled, key, run_id, source)


def build_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_events(read_spread(spark, folder, "review_rows"))


def encode_events_json_job(spark: SparkSession, folder: str) -> DataFrame:
    return encode_json(build_events_job(spark, folder), RAW_EVENT_FIELDS, keep=["event_id"])


def publish_events(events: DataFrame, topic_location: str, fmt: str = "parquet", topic: str = "reviews_raw") -> str | None:
    """Publish each event as one unkeyed JSON message."""
    return topic_sink.publish(encode_json(events, RAW_EVENT_FIELDS), topic_location, fmt, topic)


def reviews_to_raw_topic(spark: SparkSession, review_path: str, topic_location: str, fmt: str = "parquet",
                         topic: str = "reviews_raw", seed: int = 0, source: str = DEFAULT_SOURCE,
                         review_format: str = "parquet") -> int:
    """Read a review table (Parquet, or CSV by header), turn it into events and publish them.
    A missing input is an error. Returns the number of events sent."""
    if review_format == "csv":
        reviews = read_review_csv(spark, review_path)
        # Without a key, the row's position in its file split keys it (stable for the same
        # files, so a recomputed task derives the same ids), as a negative number.
        reviews = reviews.withColumn("row_id", F.coalesce("row_id", -1 - F.monotonically_increasing_id()))
    else:
        reviews = spark.read.parquet(review_path)
        cols = set(reviews.columns)
        reviews = reviews.select(
            *[F.col("row_id")] if "row_id" in cols else [F.monotonically_increasing_id().alias("row_id")],
            *[(F.col(c) if c in cols else F.lit(None)).cast("string").alias(c) for c in ("text", "customer_id", "channel")])
    events = review_events(reviews, "row_id", seed, source=source).persist()
    try:
        publish_events(events, topic_location, fmt, topic)
        return events.count()
    finally:
        events.unpersist()


def read_back_events(spark: SparkSession, topic_location: str) -> DataFrame:
    msgs = topic_sink.read_published(spark, topic_location)
    return decode_events(msgs, keep=[])


def reviews_to_raw_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    topic = new_run_dir(spark, "raw_topic")
    reviews_to_raw_topic(spark, table_path(folder, "review_rows"), topic)
    return read_back_events(spark, topic)


def sink_raw_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    topic = new_run_dir(spark, "raw_topic")
    publish_events(build_events_job(spark, folder), topic)
    return topic_sink.read_published(spark, topic).select("key", F.col("value").cast("string").alias("value"))


def corpus_to_raw_topic(spark: SparkSession, corpus_path: str, topic_location: str, n: int = DEFAULT_SAMPLE_N,
                        seed: int = 0, csv_root: str | None = None, fmt: str = "parquet",
                        corpus_format: str = "parquet") -> int:
    """The whole intake: parse, sample, (optional CSV hop), clean, fill, wrap and publish.
    The sample has no customer or channel, so both are filled for every event. A CSV carries no
    key, so on either way a review is keyed by its text, label and occurrence among equal ones."""
    from moodwire.operators.corpus import decode_lines

    lines = read_corpus(spark, corpus_path, corpus_format).select("line_id", "line")
    sample = sample_fixed_size(parse_labeled_lines(decode_lines(lines)), n, seed)
    if csv_root:
        csv_sink.write_labeled_csv(sample.select("text", "label"), csv_root)
        sample = csv_sink.read_labeled_csv(spark, csv_root)
    sample = sample.select(F.coalesce("text", F.lit("")).alias("text"), "label")  # CSV reads empty text as null
    keyed = number_copies(sample.where(strip_ws(F.col("text")) != ""))  # blank reviews make no event
    reviews = keyed.select(F.md5(F.to_json(F.struct("text", "label", "occurrence"))).alias("key"), "text", F.lit(None).cast("string").alias("customer_id"),
                           F.lit(None).cast("string").alias("channel"))
    events = review_events(reviews, "key", seed).persist()
    try:
        publish_events(events, topic_location, fmt)
        return events.count()
    finally:
        events.unpersist()


def corpus_to_raw_topic_job(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE_N, seed: int = 0) -> DataFrame:
    topic = new_run_dir(spark, "raw_topic")
    corpus_to_raw_topic(spark, table_path(folder, "corpus_lines"), topic, n, seed)
    return read_back_events(spark, topic)
