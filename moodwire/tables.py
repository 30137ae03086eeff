"""Reading the tables a job works on, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


# Session setting: the number of partitions that ``spread`` deals a table scan into.
SCAN_PARTITIONS = "spark.moodwire.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a table scan round-robin over as many partitions as ``SCAN_PARTITIONS`` names.

    Off unless the session sets it: it shuffles the whole table, which only pays for small
    tables written as one file with one row group, where a scan would keep one core busy.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df if partitions is None or df.isStreaming else df.repartition(int(partitions))


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` for tables whose rows carry per-row work (text to tokenise or parse)."""
    return spread(read_table(spark, folder, name))
