"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int, column: str = "doc_id") -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, training: Column) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents with each label, 0 and 1.

    Only label rows where ``training`` holds are used. The choice depends on a hash of the id, so
    it is the same on every run. Rows without id or label are ignored; a document with several
    labels counts as 1 if any is. The ids, at most 2 * per_class, are broadcast, so texts are
    filtered where they are read.
    """
    known = labels.where(training & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = reduce(DataFrame.union, chosen).select("doc_id", "label")
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return found.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
