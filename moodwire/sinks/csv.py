"""Writing (text, label) rows as a CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire import storage
from moodwire.sources.reviews import CSV_OPTIONS


def write_csv_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as header CSV files in a new version folder of ``root`` (missing parent
    folders are created); the new version replaces the visible content. Returns its folder."""
    return storage.write_version(df, root, "csv", **CSV_OPTIONS)


def write_labeled_csv(rows: DataFrame, root: str) -> str:
    """The sample CSV: header ``text,label``, quotes doubled, white space kept."""
    return write_csv_version(rows.select("text", "label"), root)


def read_labeled_csv(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a ``text,label`` CSV, read by header; empty text reads as null."""
    return storage.read_current(spark, root, "csv", schema="text string, label string", **CSV_OPTIONS)
