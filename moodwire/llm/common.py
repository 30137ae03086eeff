"""Helpers shared by the operators: whole-text Arrow functions and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.session import new_run_dir


def words(text: bytes) -> list[bytes]:
    """Words of UTF-8 bytes: maximal runs without ASCII white space (space, tab to carriage return)."""
    return text.split()


def per_text(fn: Callable[[bytes], object], returns: str, arrow_type: pa.DataType, column: str = "text") -> Column:
    """``fn`` over the UTF-8 bytes of each text (null: empty), Arrow-batched, as a new column."""

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fn(t.as_py() or b"") for t in texts], type=arrow_type)

    return apply(F.col(column).cast("binary"))


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterable[tuple]], schema: T.StructType | str, batch: int = 5_000) -> DataFrame:
    """``fn`` over the rows of each partition in their order, as tuples; it yields tuples of ``schema``.

    Rows pass through in small batches, so ``fn`` holds only what it keeps itself.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter(fn(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))))
        while ready := list(islice(rows, batch)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps then start from files that outlive any executor, and joins see a plain scan,
    whose skewed partitions adaptive execution can split.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after setting the session to hand Python 1,000 rows at a time, unless it has a setting of its own.

    Spark's default of 10,000 whole texts takes hundreds of megabytes a task, in the executor and
    again in its Python worker, and neither gives them back before the next step.
    """
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, "1000")
    return docs
