"""Folders that are written once and never changed in place.

Replacing a table means writing a new version folder next to the old ones; a version counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so a reader sees either the
old or the new content, never a mix. Nothing is deleted: old versions stay until an operator
removes them. Newer and older are told by numbers in the folders' names, never by a clock. Folder listing goes through the Hadoop FileSystem API on the driver (metadata
only), so the same code works on HDFS and object stores.
"""

from __future__ import annotations

import json
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix``, sorted; [] if none."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def modified_at(spark: SparkSession, path: str) -> int:
    """Modification time of a file or folder, in milliseconds."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file (compressed files too), or None if it is empty."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(reader).readLine()
    finally:
        stream.close()


def remember(spark: SparkSession, path: str, value: str) -> str:
    """The one line kept in the file ``path``; the first call writes ``value`` there."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.writeBytes(value)
        out.close()
        fs.rename(draft, p)  # whole or not at all
    return first_line(spark, path)


def _batch_and_attempt(path: str) -> tuple[int, str]:
    batch, attempt = path.rstrip("/").rsplit("/", 1)[-1][1:].split("-", 1)
    return int(batch), attempt


def batch_ids_of(paths: list[str]) -> list[int]:
    """Batch numbers of attempt folders returned by ``committed_batch_paths``."""
    return [_batch_and_attempt(p)[0] for p in paths]


def _next_version(spark: SparkSession, folder: str, prefix: str = "") -> str:
    """A name that sorts after every version in ``folder`` so far, finished or not; unique across writers."""
    numbers = [re.match(r"v(\d+)-", name.removeprefix(prefix)) for name in list_dirs(spark, folder, prefix + "v")]
    return f"v{max((int(n[1]) for n in numbers if n), default=0) + 1:020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its folder."""
    path = f"{root.rstrip('/')}/{_next_version(df.sparkSession, root)}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder of ``root``, or None."""
    for name in reversed(list_dirs(spark, root, "v")):
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_batch(df: DataFrame, root: str, run_key: str, batch_id: int, fmt: str = "parquet", **options) -> str:
    """Write one micro-batch as the folder ``root/run=<run_key>/b<batch_id>-<attempt>``.

    Every attempt is a new folder, and readers take only the newest committed attempt of each
    batch, so writing a batch number again replaces that batch instead of adding rows.
    ``run_key`` identifies the checkpoint, so a new checkpoint never shadows older output.
    """
    run, batch = f"{root.rstrip('/')}/run={run_key}", f"b{int(batch_id):012d}-"
    path = f"{run}/{batch}{_next_version(df.sparkSession, run, batch)}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def committed_batch_paths(spark: SparkSession, root: str, run: str | None = None) -> list[str]:
    """The newest committed attempt folder of every batch of every run (or of one run) under ``root``."""
    out, root = [], root.rstrip("/")
    for folder in ([f"run={run}"] if run else list_dirs(spark, root, "run=")):
        _, holders = _contents(spark, f"{root}/{folder}", merged=False)
        out += [f"{root}/{folder}/{name}" for _, name in holders.values()]
    return sorted(out)


# In merged folders: the batch that a row came from.
BATCH = "_batch"
MERGE_AT = 8  # as many merged folders of one level are merged into one of the next


def _contents(spark: SparkSession, run_folder: str, merged: bool = True) -> tuple[dict[str, dict], dict[int, tuple[str, str]]]:
    """What readers of a run see: merged folders with their lists, and per batch its newest attempt and the folder holding it.

    A merged folder's list names the attempt of every batch in it and the merged folders that it
    replaces. It is written before the folder, so it is there once the folder counts.
    """
    names, lists, holders = list_dirs(spark, run_folder), {}, {}
    for name in names if merged else []:
        if name.startswith("merged") and is_committed(spark, f"{run_folder}/{name}"):
            lists[name] = json.loads(first_line(spark, f"{run_folder}/{name}.list"))
    replaced = {name for held in lists.values() for name in held["replaces"]}
    lists = {name: held for name, held in lists.items() if name not in replaced}
    for name, held in lists.items():
        for batch, attempt in held["batches"].items():
            holders[int(batch)] = max(holders.get(int(batch), ("", "")), (attempt, name))
    for name in reversed([n for n in names if n.startswith("b")]):
        batch, attempt = _batch_and_attempt(name)
        if attempt > holders.get(batch, ("", ""))[0] and is_committed(spark, f"{run_folder}/{name}"):
            holders[batch] = attempt, name
    return lists, holders


def _rows(spark: SparkSession, run_folder: str, lists: dict[str, dict], holders: dict[int, tuple[str, str]],
          schema, fmt: str = "parquet", options: dict | None = None) -> list[DataFrame]:
    """Rows of single batches, and of merged folders less those of batches written again since."""
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    parts, loose = [], [f"{run_folder}/{name}" for _, name in holders.values() if name.startswith("b")]
    if loose:
        batch = F.regexp_extract("_metadata.file_path", r"/b(\d+)-[^/]+/[^/]+$", 1).cast("long")
        parts.append(spark.read.format(fmt).options(**(options or {})).schema(schema).load(loose).select("*", batch.alias(BATCH)))
    for name, held in lists.items():
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(f"{run_folder}/{name}")
        again = [int(batch) for batch in held["batches"] if holders[int(batch)][1] != name]
        parts.append(rows.where(~F.col(BATCH).isin(again)) if again else rows)
    return parts


def read_batches(spark: SparkSession, root: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """All committed batches under ``root`` as one table (empty with ``schema`` if none)."""
    runs = [f"{root.rstrip('/')}/{run}" for run in list_dirs(spark, root, "run=")]
    parts = [part for run in runs for part in _rows(spark, run, *_contents(spark, run), schema, fmt, options)]
    return reduce(DataFrame.unionByName, parts).drop(BATCH) if parts else spark.createDataFrame([], schema)


def compact_batches(spark: SparkSession, root: str, schema) -> None:
    """Gather the many small Parquet files of every run's batches into few large ones.

    Single batches are merged into one folder. Once a level has MERGE_AT merged folders, they go
    into one of the next level, so a row is written again only as often as the levels grow, and large files
    stay as they are. A merged folder counts only once it is whole, and readers then skip what it replaces; one that
    stops midway changes nothing. Batches written meanwhile are not on its list and are read by
    themselves, and a batch written again replaces its own rows.
    """
    for run in (f"{root.rstrip('/')}/{name}" for name in list_dirs(spark, root, "run=")):
        lists, holders = _contents(spark, run)
        chosen, level = {name for _, name in holders.values() if name.startswith("b")}, 1
        if not chosen:
            continue
        while len(same := [name for name in lists if name.startswith(f"merged{level}-")]) >= MERGE_AT - 1:
            chosen, level = chosen | set(same), level + 1
        held = {batch: holder for batch, holder in holders.items() if holder[1] in chosen}
        replaced = {name: lists[name] for name in lists if name in chosen}
        rows = reduce(DataFrame.unionByName, _rows(spark, run, replaced, holders, schema))
        name = f"merged{level}-{uuid.uuid4().hex}"
        remember(spark, f"{run}/{name}.list", json.dumps({"batches": {b: attempt for b, (attempt, _) in held.items()}, "replaces": sorted(replaced)}))
        rows.hint("rebalance").write.mode("errorifexists").parquet(f"{run}/{name}")
