"""Dealing documents into a fixed number of shards of nearly equal bytes.

Documents are ordered by a key that depends on the text alone, so equal texts lie together.
Splitters taken from a size-weighted sample of the keys cut the order into many small ranges of
similar size; ranges that still hold too much, such as one text with very many copies, are
divided further. Exact sizes per range then place every document, without sorting the whole
corpus or gathering a shard in one task.
"""

from __future__ import annotations

import heapq
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moodwire.llm.common import staged

SHARDS = 24
RANGE_ROWS = 2_000  # aimed at per range
MOST_RANGES = 20_000  # bounds what the driver holds: some numbers per range
KEYS_PER_RANGE = 8
# Groups of equal texts above 1/FINE of a shard are placed one by one, whole up to 1/WHOLE of a shard.
FINE = 64
WHOLE = 4


def _place_large(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Largest first, each to the emptiest shard: the shard of each, and the bytes on each shard."""
    heap, placed, load = [(0, s) for s in range(shards)], [], [0] * shards
    for size in sizes:
        filled, shard = heapq.heappop(heap)
        placed.append(shard)
        load[shard] = filled + size
        heapq.heappush(heap, (load[shard], shard))
    return placed, load


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[float]:
    """Range boundaries: quantiles of a size-weighted sample of keys (about KEYS_PER_RANGE a range).

    A key drawn for several quantiles holds much of the data and gets a range of its own.
    """
    draw = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    keys = sorted(r[0] for r in rows.where(draw < F.col("size") * (KEYS_PER_RANGE * ranges / total)).select("key").collect())
    cuts = [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []
    twice = {a for a, b in zip(cuts, cuts[1:]) if a == b}
    return [-math.inf, *sorted({0.5, *cuts, *(math.nextafter(k, math.inf) for k in twice)}), math.inf]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus 8), text_crc32, shard, slot (from 0 without gaps).

    Shards differ in bytes by about 1/64 of a shard. Equal texts share a shard unless their group
    is larger than a quarter of one. Null texts count as empty. Rows without a doc_id and repeated
    rows each take a slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Row numbers are fixed by writing them once; later steps only read them.
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(1 << 53))).alias("key"),
        F.monotonically_increasing_id().alias("row")), "sharding")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    fine = (total or 0) / shards / FINE

    # At most shards * FINE groups, and as many single documents of larger groups, are this large.
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fine)
    whole = [(r["bytes"], r["key"], None) for r in groups.where(F.col("bytes") <= fine * FINE / WHOLE).collect()]
    widest = groups.where(F.col("bytes") > fine * FINE / WHOLE).select("key")
    single = rows.where(F.col("size") > fine).join(F.broadcast(widest), "key").select("size", "row").collect()
    units = sorted([*whole, *((r["size"], None, r["row"]) for r in single)], key=lambda u: (-u[0], u[1] or 0.0, u[2] or 0))
    placed, load = _place_large([u[0] for u in units], shards)
    session = docs.sparkSession
    by_key = session.createDataFrame([(u[1], s) for u, s in zip(units, placed) if u[2] is None], "key double, key_shard int")
    by_row = session.createDataFrame([(u[2], s) for u, s in zip(units, placed) if u[2] is not None], "row long, row_shard int")
    rows = rows.join(F.broadcast(by_key), "key", "left").join(F.broadcast(by_row), "row", "left") \
        .withColumn("shard", F.coalesce("key_shard", "row_shard")).drop("key_shard", "row_shard")

    ranges = min(MOST_RANGES, max(shards, (count or 0) // RANGE_ROWS * 2))
    small = Bucketizer(splits=_splitters(rows.where("shard is null"), ranges, total or 1), inputCol="key", outputCol="bucket") \
        .transform(rows.where("shard is null").drop("shard")).withColumn("range", F.col("bucket").cast("int")).drop("bucket")
    deal = F.pmod(F.xxhash64("row"), F.lit(1 + ranges // shards)).cast("int")
    large = rows.where("shard is not null").withColumns({"range": F.lit(-1), "part": deal})
    found = small.groupBy("range").agg(F.count("*").alias("n"), (F.min("key") == F.max("key")).alias("one_key")).collect()
    usual = max(1, 2 * (count or 0) // ranges)
    overfull = {r["range"]: (-(-r["n"] // usual), r["one_key"]) for r in found if r["n"] > 2 * usual}
    part = F.lit(0)
    if overfull:
        parts = F.create_map(*(F.lit(x) for k, (n, _) in overfull.items() for x in (k, n)))
        alike = F.array(*(F.lit(k) for k, (_, one) in overfull.items() if one)).cast("array<int>")
        spread = F.when(F.array_contains(alike, F.col("range")), F.xxhash64("row")).otherwise(F.xxhash64("key"))
        part = F.coalesce(F.pmod(spread, F.try_element_at(parts, F.col("range"))), F.lit(0))
    small = small.withColumn("part", part.cast("int"))

    own = W.partitionBy("range", "part")
    bases = small.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = W.orderBy("range", "part").rowsBetween(W.unboundedPreceding, -1)  # over ranges, not rows of data
    bases = bases.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    copies = W.partitionBy("range", "part", "key")
    at = F.sum("size").over(own.orderBy("key", "row")) - F.col("size")
    small = small.withColumn("at", at).withColumn("group_size", F.sum("size").over(copies)).withColumn("group_at", F.min("at").over(copies))
    whole = F.col("group_size") <= fine
    middle = F.col("base") + F.when(whole, F.col("group_at") + F.col("group_size") / 2).otherwise(F.col("at") + F.col("size") / 2)
    room, full = sum(max(0.0, (total or 0) / shards - b) for b in load) or 1.0, 0.0
    rest, ends = (total or 0) - sum(load), []
    for b in load[:-1]:
        full += max(0.0, (total or 0) / shards - b) * rest / room
        ends.append(full)
    shard = sum((F.when(F.col("middle") >= end, 1).otherwise(0) for end in ends), F.lit(0))
    small = small.join(F.broadcast(bases), ["range", "part"]).withColumn("middle", middle).withColumn("shard", shard)

    placed = staged(small.select(*large.columns).union(large), "sharding")
    sizes = placed.groupBy("shard", "range", "part").count()
    earlier = W.partitionBy("shard").orderBy("range", "part").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.select("shard", "range", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(W.partitionBy("shard", "range", "part").orderBy("key", "row"))
    return placed.withColumn("place", place).join(F.broadcast(firsts), ["shard", "range", "part"]) \
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), (F.col("first") + F.col("place") - 1).alias("slot"))
