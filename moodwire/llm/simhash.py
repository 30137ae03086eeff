"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within distance 2h share a point within h bits of both. So each emits every
variant within h bits of itself (its ball), variants are shuffled together, and fingerprints
that meet at one variant are linked. All that meet there are within 2h bits of each other, so
linking each to the first one keeps every group connected with a linear number of links.

A 64-bit ball of radius 2 has 2,081 variants, too many for documents that resemble no other.
A first pass therefore looks at part of the bits: of three thirds, some two together hold at
most 2/3 of the differing bits, so smaller balls over each pair of thirds (about 130 variants)
find every fingerprint that can have a partner. Only those emit their full ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import per_text, staged, words
from moodwire.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_BLOCK = 50_000
_THIRDS = (range(0, 21), range(21, 42), range(42, 64))


def _signed(value: int) -> int:
    """An unsigned 64-bit value as the long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed long: bit i is 1 if it is set in over half the shingles' XXH64.

    A-Z are lower-cased; repeated shingles count each time. A text with fewer words than a
    shingle has one shingle, its words; a text without words has fingerprint 0.
    """
    tokens = words(text.lower())
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(tokens, lambda at, w: at + len(w) + 1, initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[min(shingle, len(tokens)) - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(last), _BLOCK):  # bounds memory on very long texts
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + _BLOCK], last[at:at + _BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(last), bitorder="little").view("<i8")[0])


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(bits, n)]


def _ball(centre: F.Column, flips: list[int]) -> F.Column:
    """All variants of a fingerprint under the given flips."""
    return F.transform(F.lit(flips).cast("array<long>"), lambda flip: centre.bitwiseXOR(flip))


def _first_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (variant, fingerprint) in order: link each fingerprint to the first one with its variant."""
    variant = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        v, f = (batch.column(i).to_numpy() for i in (0, 1))
        new = np.r_[v[0] != variant, v[1:] != v[:-1]]
        run = np.maximum.accumulate(np.where(new, np.arange(len(v)), -1))
        firsts = np.where(run >= 0, f[run], first if first is not None else 0)
        variant, first = v[-1], firsts[-1]
        links = np.unique(np.stack([firsts, f], 1)[firsts != f], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _meet(prints: DataFrame, variants: F.Column) -> DataFrame:
    """Distinct links (a, b) between fingerprints that share a variant; a hot variant is streamed, not gathered."""
    balls = prints.select(F.explode(variants).alias("variant"), "fingerprint")
    runs = balls.repartition("variant").sortWithinPartitions("variant", "fingerprint")
    return runs.mapInArrow(_first_of_runs, "a long, b long").distinct()


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` longs within an even ``max_distance`` bits.

    Not every close pair is listed, but any two close fingerprints are joined by a chain of links,
    each of them between fingerprints that are close themselves.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    own = F.col("fingerprint")
    partial = []
    for pair in combinations(_THIRDS, 2):
        kept = [b for third in pair for b in third]
        radius = -(-(2 * max_distance // 3) // 2)
        seen = own.bitwiseAND(F.lit(_signed(sum(1 << b for b in kept))))
        partial.append(_ball(seen, _flips(kept, radius)))
    possible = _meet(prints, F.concat(*partial))
    possible = staged(possible.select(F.explode(F.array("a", "b")).alias("fingerprint")).distinct(), "simhash")
    near = _meet(possible, _ball(own, _flips(list(range(64)), max_distance // 2)))
    return near.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long), component_id, representative.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    component_id is the smallest doc_id reachable over links (null if no document there has one).
    ``representative`` is the (doc_id, text_hash) of the one document that stands for the group.
    Copies share a fingerprint and are linked once, however many there are. Texts that are null,
    empty or blank have fingerprint 0. Repeated rows each get a row.
    """
    prints = staged(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        per_text(lambda t: fingerprint(t, shingle), "long", pa.int64()).alias("fingerprint")), "simhash")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash")
    roots = connected_components(links(distinct.select("fingerprint"), max_distance))
    linked = staged(distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "root", "first"), "simhash")
    firsts = staged(linked.groupBy("root").agg(F.min("first").alias("group_first")), "simhash")
    grouped = linked.join(firsts, "root").select("fingerprint", "group_first")
    every = staged(distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("r")), "simhash")
    return prints.join(every, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("r.doc_id").alias("component_id"),
        F.struct("r.doc_id", "r.text_hash").alias("representative"))


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle, max_distance)
    kept = staged(groups.select("representative.*").distinct(), "simhash")
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs["text"]) == kept["_kept_hash"])
    # Only repeated rows of one document still share both keys.
    return docs.join(kept, same).dropDuplicates(["_kept_id", "_kept_hash"]).drop("_kept_id", "_kept_hash")
