"""Reading a labelled corpus line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators.corpus import decode_lines


def read_corpus_table(spark: SparkSession, path: str) -> DataFrame:
    """A corpus stored as a table of raw lines (line_id, source_file, line_no, line bytes).
    A missing path is an error."""
    return spark.read.parquet(path)


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """Corpus text files, one row per line: (line_id, source_file, line). The line keeps its raw
    bytes; ``line_id`` is unique within this read. A missing path is an error."""
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_name").alias("source_file"),
                    F.col("value").cast("binary").alias("line")))


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A corpus given as a table of raw lines (``parquet``) or as text files (``text``)."""
    if fmt not in ("parquet", "text"):
        raise ValueError("a corpus is 'parquet' or 'text'")
    return read_corpus_text(spark, path) if fmt == "text" else read_corpus_table(spark, path)


def scan_labeled_text(lines: DataFrame) -> DataFrame:
    """(line_id, value): each line as text, with bytes that are not valid UTF-8 removed.
    White space, carriage returns, case and genuine U+FFFD characters are kept."""
    return decode_lines(lines.select("line_id", "line"), "line", "value")
