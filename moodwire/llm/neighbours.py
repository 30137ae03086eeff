"""Approximate nearest neighbours by inner product over a pruned graph per shard.

Vectors are dealt over shards of bounded size. In each shard every vector gets a few directed
edges: a greedy search through the graph so far proposes neighbours, and pruning keeps a
neighbour only if no kept one is much closer to it, so edges point in different directions. A
query walks each shard's graph with a beam of its best finds; the finds of all shards are merged
by their exact inner products.

Inner products are turned into distances by one extra coordinate that gives all vectors of a
shard the same length; for such vectors the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moodwire.llm.common import staged

SHARD_VECTORS = 16_384
QUERY_BLOCK = 512
DEGREE, BEAM, QUERY_BEAM, RELAXATION = 32, 64, 192, 1.2
_SEED_POINTS, _STARTS, _BATCH = 1_024, 16, 512


def _with_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate, so that all have the length of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], 1).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Per query the points found, nearest first (-1 where fewer).

    Starts from the nearest few of the entry points and follows the edges of the best unvisited find.
    """
    rows = np.arange(len(queries))
    starts = min(len(entries), _STARTS)
    start_far = (queries ** 2).sum(1)[:, None] + (points[entries] ** 2).sum(1) - 2 * queries @ points[entries].T
    nearest_starts = start_far.argpartition(starts - 1, 1)[:, :starts]
    found = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    found[:, :starts], far[:, :starts] = entries[nearest_starts], np.take_along_axis(start_far, nearest_starts, 1)
    seen = np.zeros((len(queries), len(points)), bool)
    seen[rows[:, None], found[:, :starts]] = True
    done = found < 0
    while True:
        open_far = np.where(done, np.inf, far)
        best = open_far.argmin(1)
        active = np.flatnonzero(np.isfinite(open_far[rows, best]))
        if not active.size:
            order = far.argsort(1, kind="stable")
            return np.take_along_axis(found, order, 1)
        done[active, best[active]] = True
        near = edges[found[active, best[active]]]
        new = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(new, near, found[active, best[active]][:, None])] = True
        step = points[near] - queries[active][:, None]
        step_far = np.where(new, np.einsum("ijk,ijk->ij", step, step), np.inf)
        all_far = np.concatenate([far[active], step_far], 1)
        keep = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        far[active] = np.take_along_axis(all_far, keep, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(new, near, -1)], 1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), keep, 1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` neighbours for each of ``own``, nearest first (-1 pads).

    A candidate is dropped once a kept neighbour is RELAXATION times closer to it than the point is.
    """
    vectors = points[candidates]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    far = np.einsum("ijk,ijk->ij", vectors - points[own][:, None], vectors - points[own][:, None])
    ordered = np.sort(candidates, 1)
    repeated = np.zeros_like(candidates, bool)
    place = candidates.argsort(1, kind="stable")
    np.put_along_axis(repeated, place[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    far = np.where((candidates < 0) | (candidates == own[:, None]) | repeated, np.inf, far)
    kept, rows = np.full((len(own), degree), -1), np.arange(len(own))
    alive = far.copy()
    for i in range(degree):
        best = alive.argmin(1)
        some = np.isfinite(alive[rows, best])
        if not some.any():
            break
        kept[some, i] = candidates[some, best[some]]
        alive[RELAXATION ** 2 * between[rows, best] <= far] = np.inf
        alive[rows, best] = np.inf
    return kept


def _link_back(points: np.ndarray, edges: np.ndarray, sources: np.ndarray) -> None:
    """Add the reverse of the edges from ``sources``; a point with too many edges is pruned anew."""
    start, end = np.repeat(sources, edges.shape[1]), edges[sources].ravel()
    start, end = start[end >= 0], end[end >= 0]
    order = end.argsort(kind="stable")
    start, end = start[order], end[order]
    while end.size:
        first = np.r_[True, end[1:] != end[:-1]]
        place = np.arange(len(end)) - np.maximum.accumulate(np.where(first, np.arange(len(end)), 0))
        now = place < edges.shape[1]  # the rest follows in the next turn
        targets = end[first]
        more = np.full((len(targets), edges.shape[1]), -1)
        more[np.searchsorted(targets, end[now]), place[now]] = start[now]
        for at in range(0, len(targets), _BATCH):
            own = targets[at:at + _BATCH]
            edges[own] = prune(points, own, np.concatenate([edges[own], more[at:at + _BATCH]], 1), edges.shape[1])
        start, end = start[~now], end[~now]


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directed edges (points x DEGREE, -1 pads) and the points from which searches may start."""
    edges = np.full((len(points), DEGREE), -1)
    order = np.random.default_rng(len(points)).permutation(len(points))
    seeds, rest = order[:_SEED_POINTS], order[_SEED_POINTS:]
    for at in range(0, len(seeds), _BATCH):
        own = seeds[at:at + _BATCH]
        far = ((points[own] ** 2).sum(1)[:, None] + (points[seeds] ** 2).sum(1)) - 2 * points[own] @ points[seeds].T
        # The nearest, and some from anywhere, so that far regions stay reachable.
        near = seeds[far.argsort(1)[:, :BEAM]]
        edges[own] = prune(points, own, np.concatenate([near, np.tile(seeds[::max(1, len(seeds) // BEAM)], (len(own), 1))], 1))
    _link_back(points, edges, seeds)
    for at in range(0, len(rest), _BATCH):
        own = rest[at:at + _BATCH]
        edges[own] = prune(points, own, beam_search(points, edges, seeds, points[own]))
        _link_back(points, edges, own)
    return edges, seeds


def usable(column: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _shard_graphs(vectors: DataFrame, shards: int, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, their smallest ids and the graph, as packed arrays.

    Of equal vectors only the k + 1 smallest ids can appear among k nearest (one may be the
    query's own), so copies beyond that are left out before anything is gathered.
    """
    place = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = few.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        order = np.lexsort(vectors.T)
        vectors, ids = vectors[order], rows["ids"].to_numpy()[order]
        edges, entries = build_graph(_with_length(vectors))
        counts = np.array([len(i) for i in ids], np.int32)
        return pd.DataFrame({"shard": [key[0]], "vectors": [vectors.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
                             "entries": [entries.astype(np.int32).tobytes()], "counts": [counts.tobytes()], "ids": [np.concatenate(ids).astype(np.int64).tobytes()]})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(build, "shard int, vectors binary, edges binary, entries binary, counts binary, ids binary")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each row pairs a shard's graph with a block of queries."""
    for batch in batches:
        for row in batch.to_pylist():
            edges = np.frombuffer(row["edges"], np.int32).reshape(-1, DEGREE)
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(edges), -1)
            counts, ids = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["ids"], np.int64)
            starts = np.cumsum(counts) - counts
            queries = np.array([q["embedding"] for q in row["queries"]], np.float32)
            at_origin = np.concatenate([queries, np.zeros((len(queries), 1), np.float32)], 1)
            found = beam_search(_with_length(vectors), edges, np.frombuffer(row["entries"], np.int32), at_origin, QUERY_BEAM)
            out = []
            for query, vector, near in zip(row["queries"], queries.astype(np.float64), found):
                near = near[near >= 0]
                scores = vectors[near].astype(np.float64) @ vector
                own = [(-s, i) for s, n in zip(scores.tolist(), near.tolist()) for i in ids[starts[n]:starts[n] + counts[n]].tolist()]
                out += [(query["vec_id"], i, -s) for s, i in sorted(x for x in own if x[1] != query["vec_id"])[:k]]
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products found among all other vectors.

    Ties go to the smaller vec_id. Vectors that are null, zero, not finite, without an id, or of
    another length than most take no part; repeated rows count once.
    """
    good = vectors.select("vec_id", "embedding").where(usable() & F.col("vec_id").isNotNull())
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    good = good.where(F.size("embedding") == (sizes["size"] if sizes else 0)).dropDuplicates(["vec_id"])
    count = sizes["count"] if sizes else 0
    shards = 1 + count // SHARD_VECTORS
    graphs = staged(_shard_graphs(good, shards, k), "neighbours")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(1 + count // 20 // QUERY_BLOCK))
    blocks = good.where(is_query).groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = everywhere.join(graphs, "shard").repartition("shard", "block")
    found = pairs.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
