"""Removing every string of a fixed length that also starts at an earlier place of the corpus.

Texts are cut into overlapping pieces by content: all strings whose smallest-hashed part is the
same lie in pieces with the same anchor, in whatever text they occur. Equal strings therefore
meet in one group, and a suffix array of each group finds them. Pieces that occur several times
are sorted once, and anchors that occur once are left out, unless their piece could repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moodwire.llm.common import map_rows, per_text, staged
from moodwire.llm.suffixes import common_prefixes, sort_suffixes

LENGTH = 100
PART = 24  # bytes that an anchor is hashed from
SIDE = (LENGTH - PART) // 2  # a string reaches at least so far beyond its anchor's part, on one side
PIECE = 4_096  # strings in a piece, at most
SHARD_BYTES = 2_500_000  # sorted at once in a task, which takes about 100 times as much memory
MOST_PIECES = 20_000  # different pieces of one anchor that are sorted together
TASK_PIECES = 60_000  # different pieces that a task sorts, about
MOST_TASKS = 20_000

VERSION = "_version"  # a hash of the text, which tells texts with one doc_id apart
PIECES = "array<struct<anchor: long, digest: long, start: int, length: int>>"
CUT = "struct<kept: binary, removed: array<struct<start: int, end: int>>>"

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_HALF = np.uint64(32)


def _bytes(text: Column | str) -> Column:
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")).cast("binary")


def _words(text: bytes) -> np.ndarray:
    """The 8 bytes from each place on, as a number."""
    return np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))


def _parts(words: np.ndarray) -> np.ndarray:
    """A hash of the PART bytes from each place on."""
    parts = words[:-16] * _MIX[0] ^ words[8:-8] * _MIX[1] ^ words[16:] * _MIX[2]
    parts ^= parts >> _HALF
    parts *= _MIX[3]
    parts ^= parts >> _HALF
    return parts


def _cut(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, starts and lengths of the pieces of a text; each string of LENGTH bytes lies in one."""
    count = len(text) - LENGTH + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 3
    parts = _parts(_words(text))
    span, window = 1, LENGTH - PART + 1
    while span * 2 <= window:
        parts = np.minimum(parts[:-span], parts[span:])
        span *= 2
    least = np.minimum(parts[:count], parts[window - span:][:count])
    new = np.empty(count, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[::PIECE] = True
    starts = np.flatnonzero(new)
    return least[starts].view(np.int64), starts, np.append(starts[1:], count) - starts + LENGTH - 1


def _may_repeat(piece: bytes) -> bool:
    """Whether a piece could hold a string of LENGTH bytes twice: then the part that all its strings share occurs again later."""
    last = len(piece) - LENGTH
    return last > LENGTH - PART or piece.find(piece[last:LENGTH], last + 1) >= 0


def _anchors(text: bytes) -> np.ndarray:
    """The anchor of each piece, and once more if the piece could repeat itself."""
    anchors, starts, lengths = _cut(text)
    again = [_may_repeat(text[a:a + n]) for a, n in zip(starts.tolist(), lengths.tolist())]
    return np.append(anchors, anchors[np.array(again, bool)])


def _pieces(texts: pa.Array) -> pa.Array:
    """Pieces of each text, with a hash of the whole piece beside its anchor."""
    found, ends, digests = [], [0], []
    for text in texts:
        text = text.as_py()
        own = _cut(text)
        found.append(own)
        ends.append(ends[-1] + len(own[0]))
        digests += [xxhash.xxh3_64_intdigest(text[a:a + n]) for a, n in zip(own[1].tolist(), own[2].tolist())]
    anchors, starts, lengths = (np.concatenate(c) if c else np.empty(0, np.int64) for c in (zip(*found) if found else ((), (), ())))
    pieces = pa.StructArray.from_arrays([pa.array(anchors), pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(starts.astype(np.int32)),
                                         pa.array(lengths.astype(np.int32))], ["anchor", "digest", "start", "length"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)


def _repeats(groups: list[list[tuple]], length: int) -> Iterator[tuple]:
    """Stretches of pieces that hold strings with an earlier start in their group.

    A group holds the pieces of one anchor as (size of the group, anchor, doc_id, version, start, piece).
    """
    pieces = [p for g in groups for p in g]
    text = np.frombuffer(b"\0".join(p[5] for p in pieces) + b"\0", np.uint8).astype(np.int32) + 2
    ends = np.cumsum([len(p[5]) + 1 for p in pieces]) - 1
    last = ends[np.cumsum([len(g) for g in groups]) - 1]
    text[ends], text[last] = 1, 0
    owner = np.repeat(np.arange(len(groups), dtype=np.uint16), np.diff(last, prepend=-1))
    sizes = np.diff(ends, prepend=-1)
    firsts = ends - sizes + 1
    room = np.repeat(ends, sizes) - np.arange(len(text))

    array = sort_suffixes(text, owner)
    equal = common_prefixes(text, owner, array, room)[array] >= length
    documents = {d: i for i, d in enumerate(sorted({p[2:4] for p in pieces}, key=lambda d: (d[0] is not None, *d)))}
    bases = np.array([(documents[p[2:4]] << 32) + p[4] for p in pieces])
    places = np.repeat(bases - firsts, sizes) + np.arange(len(text))
    classes = np.flatnonzero(~equal)
    earliest = np.repeat(np.minimum.reduceat(places[array], classes), np.diff(classes, append=len(array)))
    repeated = np.zeros(len(text) + 1, np.int8)
    repeated[array] = earliest < places[array]
    edges = np.flatnonzero(np.diff(repeated, prepend=0))  # pieces end with strings too short to repeat
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        i = int(np.searchsorted(ends, a))
        _, _, doc_id, version, start, _ = pieces[i]
        yield doc_id, version, start + a - int(firsts[i]), start + b - int(firsts[i]) + length - 1


def _sharing(groups: list[list[tuple]]) -> list[list[tuple]]:
    """The groups without pieces that share no string with any piece, themselves included.

    Equal strings hold the anchor's part at the same place, and with it at least SIDE more equal bytes
    before or after. So a piece matters only if such a surrounding of the part occurs twice.
    """
    pieces = [p for g in groups for p in g]
    words = _words(b"".join(p[5] for p in pieces))
    sizes = np.array([len(p[5]) for p in pieces])
    ends = np.cumsum(sizes)
    parts = _parts(words)
    at = np.flatnonzero(parts.view(np.int64) == np.repeat(np.array([p[1] for p in pieces]), sizes)[:len(parts)])
    owner = np.searchsorted(ends, at, "right")
    before, after = at - SIDE >= (ends - sizes)[owner], at + PART + SIDE <= ends[owner]
    starts, owner = np.append(at[before] - SIDE, at[after]), np.append(owner[before], owner[after])
    keys = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, PART + SIDE - 8, 8), PART + SIDE - 8):
        keys = (keys ^ words[starts + offset]) * _MIX[0]
        keys ^= keys >> _HALF
    _, key, count = np.unique(keys, return_inverse=True, return_counts=True)
    shares = np.zeros(len(pieces), bool)
    shares[owner[count[key] > 1]] = True
    left = iter(shares.tolist())
    return [own for g in groups if (own := [p for p in g if next(left)])]


def _batches(groups: Iterable[list[tuple]]) -> Iterator[list[list[tuple]]]:
    """Whole groups, as many at once as SHARD_BYTES holds."""
    batch, held = [], 0
    for own in groups:
        size = sum(len(p[5]) for p in own)
        if batch and (held + size > SHARD_BYTES or len(batch) == 1 << 16):
            yield batch
            batch, held = [], 0
        batch.append(own)
        held += size
    if batch:
        yield batch


def _sort_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``_repeats`` of whole groups, less the pieces that share nothing."""
    # Repeated rows of a document bring the same pieces.
    groups = (list({p[2:5]: p for p in own}.values()) for _, own in groupby(rows, itemgetter(1)))
    for batch in _batches(own for some in _batches(groups) for own in _sharing(some)):
        yield from _repeats(batch, LENGTH)


def _alone(pieces: DataFrame) -> DataFrame:
    """``_repeats`` for anchors with very many different pieces: their strings are grouped one by one."""
    string = F.substring("piece", F.col("at") + 1, F.lit(LENGTH))
    place = F.struct("doc_id", VERSION, (F.col("start") + F.col("at")).alias("start"))
    strings = pieces.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH))) \
        .select(place.alias("place"), F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    first = strings.groupBy("a", "b").agg(F.min("place").alias("first"))
    return strings.join(first, ["a", "b"]).where("place > first").select("place.*").withColumn("end", F.col("start") + LENGTH)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, _version, start, end) of bytes covered by strings of LENGTH bytes that also start earlier; may overlap.

    ``docs`` has doc_id, text and ``_version``, a hash of the text. Anchors that occur once are left out
    first, unless their piece could repeat itself, then copies of a piece are told from its first place by their hashes. Only texts of
    first places are shuffled, with the shards that are sorted.
    """
    anchors = docs.select(F.explode(per_text(_anchors, "array<long>", pa.list_(pa.int64()))).alias("anchor"))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = docs.select("doc_id", VERSION, F.inline(F.arrow_udf(_pieces, PIECES)(_bytes("text"))))
    pieces = staged(pieces.join(shared, "anchor", "left_semi"), "substrings")

    place = F.struct("doc_id", VERSION, "start")
    first = pieces.groupBy("anchor", "digest").agg(F.min(F.struct(place.alias("place"), "length")).alias("first"))
    anchor = W.partitionBy("anchor")
    first = staged(first.select("anchor", "digest", "first.*", F.count("*").over(anchor).alias("group"),
                                (F.sum("first.length").over(anchor) > SHARD_BYTES).alias("large")), "substrings")
    copies = pieces.join(first.select("anchor", "digest", "place"), ["anchor", "digest"]).where(place > F.col("place"))
    copies = copies.select("doc_id", VERSION, "start", (F.col("start") + F.col("length")).alias("end"))

    wanted = first.select("anchor", "group", "large", "place.*", "length")
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs[VERSION] == wanted[VERSION])
    texts = docs.join(wanted, same).select("group", "anchor", docs["doc_id"], docs[VERSION], "start",
                                           F.substring(_bytes("text"), F.col("start") + 1, F.col("length")).alias("piece"), "large")
    large = F.col("large") | (F.col("group") > MOST_PIECES)
    # Groups of similar size are sorted together: a shard takes as many steps as its largest group.
    size = F.floor(F.log2("group")).cast("int")
    totals = {r["size"]: r["count"] for r in first.groupBy(size.alias("size")).count().collect()}
    tasks = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, n // TASK_PIECES + 1))) if totals else F.create_map(F.lit(0), F.lit(1))
    slot = F.pmod(F.xxhash64("anchor"), F.element_at(tasks, size)).cast("int")
    shards = texts.where(~large).drop("large").repartition(min(MOST_TASKS, sum(n // TASK_PIECES + 1 for n in totals.values()) or 1), size, slot)
    found = map_rows(shards.sortWithinPartitions("group", "anchor"), _sort_shards, copies.schema)
    return copies.union(found).union(_alone(texts.where(large)))


def _without(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """What is left of each text without some stretches, and these, merged where they touch."""
    found = []
    for text, own in zip(texts, stretches):
        text, removed, kept, at = text.as_py(), [], [], 0
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
            if removed and start <= removed[-1]["end"]:
                removed[-1]["end"] = max(end, removed[-1]["end"])
            else:
                removed.append({"start": start, "end": end})
        for r in removed:
            kept.append(text[at:r["start"]])
            at = r["end"]
        found.append({"kept": b"".join(kept) + text[at:], "removed": removed})
    return pa.array(found, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no string of LENGTH bytes with an earlier start covers, and ``removed``.

    Earlier is a smaller doc_id (a null one is smallest), or an earlier start in the same text. Texts are read as
    they came in, not as they are left. ``removed`` lists the stretches taken out, by byte from 0. Characters may
    be cut through, so ``kept`` is binary. Null texts count as empty. Rows with equal doc_id and text are one
    document and get equal results; different texts with one doc_id follow each other by a hash of
    the text. Other columns named kept or removed are replaced.
    """
    rows = docs.drop("kept", "removed", VERSION).withColumn(VERSION, F.xxhash64(_bytes("text")))
    stretches = repeated_stretches(rows.select("doc_id", "text", VERSION)).groupBy("doc_id", VERSION).agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    same = rows["doc_id"].eqNullSafe(stretches["doc_id"]) & (rows[VERSION] == stretches[VERSION])
    cut = F.arrow_udf(_without, CUT)(_bytes(rows["text"]), "stretches")
    return rows.join(stretches, same, "left").select(*(rows[c] for c in rows.columns if c != VERSION), cut.alias("cut")).select("*", "cut.*").drop("cut")
