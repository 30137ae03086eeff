"""Reading review tables written as CSV files with a header."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import storage

# Options that make a CSV round trip exact: quotes are doubled (never backslash-escaped),
# quoted fields may hold line breaks, and white space around values is kept.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

REVIEW_COLUMNS = ("text", "customer_id", "channel")


def csv_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of files landing in ``folder``, as a stream; their content is not read."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path")


def read_csv_files(spark: SparkSession, files: list[str], columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Read CSV files by header name, each by its own header; every value is a string, a column
    missing from a file's header reads as null and extra columns are ignored.

    Spark reads CSV columns by position, so files are grouped by header first (one short read
    each, from the driver). Files with quoted line breaks cannot be split: write many files.
    """
    by_header = defaultdict(list)
    with ThreadPoolExecutor(max_workers=16) as pool:
        for path, line in zip(files, pool.map(lambda f: storage.first_line(spark, f), files)):
            if line is not None:
                by_header[tuple(next(csv.reader([line])))].append(path)
    parts = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))]
    for header, paths in by_header.items():
        rows = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"_{i} string" for i in range(len(header)))).csv(paths)
        parts.append(rows.select(*[(F.col(f"_{header.index(c)}") if c in header else F.lit(None).cast("string")).alias(c)
                                   for c in columns]))
    return reduce(DataFrame.unionByName, parts[1:] or parts)


def read_review_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Review CSV files (a folder, or a list of files) as (row_id, text, customer_id, channel);
    row_id is null where a file has none. A missing path is an error."""
    files = path if isinstance(path, list) else [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    return read_csv_files(spark, sorted(files), ("row_id", *REVIEW_COLUMNS)).withColumn("row_id", F.col("row_id").cast("long"))
