"""The labelled corpus: line decoding, label parsing, per-file balance and fixed-size sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.hashing import draw64
from moodwire.functions.text import repair_utf8, strip_ws

NEGATIVE_MARKER = "__label__1"
POSITIVE_MARKER = "__label__2"


def decode_lines(lines: DataFrame, raw_col: str = "line", out_col: str = "value") -> DataFrame:
    """Replace the raw line bytes by their text, dropping bytes that are not valid UTF-8."""
    return lines.withColumn(out_col, repair_utf8(F.col(raw_col).cast("binary"))).drop(*([raw_col] if raw_col != out_col else []))


def _label_of(stripped: Column) -> Column:
    return (F.when(stripped.startswith(NEGATIVE_MARKER), F.lit("negative"))
            .when(stripped.startswith(POSITIVE_MARKER), F.lit("positive")))


def parse_labeled_lines(decoded: DataFrame, value_col: str = "value") -> DataFrame:
    """``__label__1 text`` -> (text, negative), ``__label__2 text`` -> (text, positive).

    The line is stripped first; the marker is a bare, case-sensitive prefix and only the first
    one is removed; the rest is stripped again. Blank and unlabelled lines are dropped, a bare
    marker gives empty text, and repeated lines stay repeated.
    """
    stripped = strip_ws(F.col(value_col))
    rest = strip_ws(F.substring(stripped, len(NEGATIVE_MARKER) + 1, 1 << 30))
    return (decoded.withColumn("label", _label_of(stripped))
            .where(F.col("label").isNotNull())
            .withColumn("text", rest)
            .drop(value_col))


def corpus_label_balance(lines: DataFrame, raw_col: str = "line", file_col: str = "source_file") -> DataFrame:
    """Per corpus file: lines, repaired (lost an invalid byte), blank, unlabelled, negative,
    positive and empty_text counts, in one pass with map-side partial aggregation."""
    raw = F.col(raw_col).cast("binary")
    stripped = strip_ws(repair_utf8(raw))
    label = _label_of(stripped)
    text = strip_ws(F.substring(stripped, len(NEGATIVE_MARKER) + 1, 1 << 30))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    blank = stripped == ""
    return (lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        n(~F.is_valid_utf8(raw.cast("string"))).alias("repaired"),
        n(blank).alias("blank"),
        n(~blank & label.isNull()).alias("unlabelled"),
        n(label == "negative").alias("negative"),
        n(label == "positive").alias("positive"),
        n(label.isNotNull() & (text == "")).alias("empty_text"),
    ))


# Rows left in the one bucket that holds the boundary before the final ordered pick.
_FINAL_PICK_ROWS = 200_000


def sample_fixed_size(rows: DataFrame, n: int, seed: int = 0, key: str = "line_id") -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement, the same for a seed whatever
    the partitioning.

    Every row gets a seeded 64-bit hash of its key; the sample is the n rows with the smallest
    (hash, key). The boundary is found by histograms over the hash's high bits (each at most
    65,536 groups, pre-aggregated map-side), narrowing to one bucket until it is small; only
    that bucket is ordered. Nothing is kept between these passes, each of which reads the keys
    alone: two up to about ten billion rows, three beyond. The sample itself is a filter, so it
    stays spread over the cluster. ``key`` must be unique and non-null.
    """
    if n <= 0:
        return rows.limit(0)
    h = "__mw_h"
    bucket_rows = rows.select(F.col(key), draw64("sample", seed, F.col(key)).alias(h))
    need, shift, size = n, 64, None  # need: rows still to take from the current bucket
    while shift and (size is None or size > _FINAL_PICK_ROWS):
        shift -= 16
        bucket = F.shiftright(F.col(h), shift) if shift else F.col(h)
        w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cut = (bucket_rows.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).withColumn("upto", F.sum("c").over(w))
               .where(F.col("upto") >= need).orderBy("b").limit(1).first())
        if cut is None:  # fewer than n rows in all
            return rows
        need, size = need - (cut["upto"] - cut["c"]), cut["c"]
        bucket_rows = bucket_rows.where(bucket == cut["b"])
    # The need-th smallest (hash, key) of the final bucket is the boundary.
    bh, bk = (bucket_rows.orderBy(h, key).limit(need)
              .agg(F.max(F.struct(F.col(h), F.col(key))).alias("m")).first()["m"])
    hv = draw64("sample", seed, F.col(key))
    return rows.where((hv < F.lit(bh)) | ((hv == F.lit(bh)) & (F.col(key) <= F.lit(bk))))


# More copies of one row than this are numbered by several tasks.
_COPIES_PER_TASK = 100_000


def number_copies(rows: DataFrame, name: str = "occurrence") -> DataFrame:
    """``rows`` with 1, 2, 3 and so on in the column ``name`` among rows that are equal in all columns.

    Equal rows are counted, map-side first, and written out again from their count, so copies are
    never gathered; a row with very many copies is written out by several tasks.
    """
    first, size = F.col("__first"), F.lit(_COPIES_PER_TASK).cast("long")
    pieces = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
              .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"), size)).alias("__first"))
              .repartition(F.xxhash64(*rows.columns), first))
    return pieces.select(*rows.columns, F.explode(F.sequence(first, F.least(F.col("__copies"), first + size - 1))).alias(name))
