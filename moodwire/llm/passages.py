"""Removing passages that repeat across or within documents.

Two kinds of stretches are hashed. Whole lines of LINE_WORDS words or more, as they are written apart from outer
white space, go wherever an earlier place has the same line. Shorter ones stay: in a large corpus nearly every
list item or line of code occurs elsewhere. Passages are stretches of about
PASSAGE_WORDS words or more, compared without regard to letter case and white space; they run
between cuts, which lie at sentence ends and at words chosen by their content alone, so a passage
is cut alike whatever surrounds it. A stretch is removed only if an earlier place, by doc_id and
position in the text, holds all of it; the first occurrence stays.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import staged

# Fewest words of a repeated passage within lines. Two characters of a script without spaces count as a word.
PASSAGE_WORDS = 20
# Fewest words of a repeated line, counted alike.
LINE_WORDS = 20
# At least one of so many consecutive word pairs begins with a cut.
CUT_PAIRS = 14
# Words remembered per Python worker, about 200 bytes each.
MEMO_WORDS = 400_000

# Thai to Myanmar, Khmer, Chinese and Japanese.
_UNSPACED = "฀-႟ក-៿⺀-⿿、-ㄯ㆐-鿿豈-﫿！-ﾟ\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]\s*|[^\s{_UNSPACED}]+\s*")
_SINGLE = re.compile(rf"[{_UNSPACED}]")
_SENTENCE_END = re.compile(r"[.!?。！？][^\w\s]*\s*\Z|\n")
_SAYS_SOMETHING = re.compile(r"[^\W_]")
_STRETCH = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())])
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
# An odd factor has an inverse modulo 2**64, so a stretch's digest does not depend on its place.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


class _Words(dict):
    """Each word's hash, without its last two bits: whether a sentence or line ends, and whether it is one unspaced character."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        own = xxhash.xxh3_64_intdigest(word.strip().lower()) & ~3
        value = self[word] = own | bool(_SENTENCE_END.search(word)) << 1 | bool(_SINGLE.match(word))
        return value


_words = _Words()


@lru_cache(maxsize=32)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the factor and of its inverse, from 1."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64) for base in (_FACTOR, _INVERSE))


def _passages(written: str, least_words: int) -> np.ndarray:
    """Starts, ends and digests of the shortest stretches of enough words from every cut onwards, and back from every cut."""
    words = _WORD.findall(written)
    n = len(words)
    marked = np.fromiter(map(_words.__getitem__, words), np.uint64, n)
    sizes = np.concatenate([[0], np.cumsum(2 - (marked & np.uint64(1)).astype(np.int64))])
    if sizes[-1] < 2 * least_words:
        return np.empty((3, 0), np.int64)
    hashes = marked >> np.uint64(2)
    cut = np.zeros(n + 1, bool)
    cut[[0, n]] = True
    cut[1:] |= (marked & np.uint64(2)) > 0
    if n > CUT_PAIRS:
        pairs = (hashes[:-1] * _FACTOR + hashes[1:]) * _INVERSE >> np.uint64(16)
        ends = np.concatenate([[0], np.cumsum((marked & np.uint64(2)) > 0)])
        plain = np.flatnonzero(ends[CUT_PAIRS:-1] == ends[:-CUT_PAIRS - 1])
        if len(plain):
            cut[np.lib.stride_tricks.sliding_window_view(pairs, CUT_PAIRS)[plain].argmin(1) + plain] = True
    cuts = np.flatnonzero(cut)
    at = sizes[cuts]
    order = np.arange(len(cuts))
    onwards, back = np.searchsorted(at, at + 2 * least_words), np.searchsorted(at, at - 2 * least_words, "right") - 1
    ahead, behind = onwards < len(cuts), back >= 0
    behind &= onwards[back] != order  # else found from the other side too
    first = cuts[np.concatenate([order[ahead], back[behind]])]
    last = cuts[np.concatenate([onwards[ahead], order[behind]])]
    powers, inverses = _powers(1 << n.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    digests = ((sums[last] - sums[first]) * inverses[first]).view(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, n)
    places = len(written) - lengths.sum() + np.concatenate([[0], np.cumsum(lengths)])
    return np.stack([places[first], places[last], digests])


def _has_words(line: str, least: int) -> bool:
    """Whether a line has a letter or digit, and ``least`` words."""
    if not _SAYS_SOMETHING.search(line) or len(line) < 2 * least - 1 and least > 1:
        return False
    return least <= 1 or sum(2 - bool(_SINGLE.match(word)) for word in _WORD.findall(line.strip())) >= 2 * least


def stretches(text: bytes, least_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS) -> np.ndarray:
    """Starts, ends and digests of each line of ``line_words`` or more, and of each passage; offsets count characters."""
    written, lines, start = text.decode("utf-8", "replace"), [], 0
    for line in written.split("\n"):
        end = min(start + len(line) + 1, len(written))
        if _has_words(line, line_words):
            digest = xxhash.xxh3_64_intdigest(line.strip(), seed=1)
            lines.append((start, end, digest - (1 << 64) if digest >> 63 else digest))
        start = end
    return np.concatenate([np.array(lines, np.int64).reshape(-1, 3).T, _passages(written, least_words)], axis=1)


def _merged(repeats: pa.ListArray) -> pa.ListArray:
    """Each row's (start, end) spans in order, with overlapping and adjoining ones joined."""
    spans, sizes = repeats.flatten(), np.diff(repeats.offsets.to_numpy())
    row = np.repeat(np.arange(len(repeats), dtype=np.int64) << 32, sizes)
    start, end = (row + spans.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(start)
    start, reached = start[order], np.maximum.accumulate(end[order])
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] > reached[:-1]) | (start[1:] >> 32 > start[:-1] >> 32)
    last = np.append(np.flatnonzero(fresh)[1:], len(start)) - 1 if len(start) else np.empty(0, np.int64)
    start, end = start[fresh], reached[last]
    offsets = np.searchsorted(start >> 32, np.arange(len(repeats) + 1)).astype(np.int32)
    low = (1 << 32) - 1
    rows = pa.StructArray.from_arrays([(start & low).astype(np.int32), (end & low).astype(np.int32)], fields=list(_SPANS.value_type))
    return pa.ListArray.from_arrays(offsets, rows)


def _without(text: str, spans: list[dict]) -> str:
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]])


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """(doc_id, text_hash, removed) for documents with passages to remove; removed lists (start, end) in characters.

    Repeated rows of one document (same doc_id and text) count as one document, so the earliest
    copy stays in each. Documents without a doc_id rank last.
    """

    @F.arrow_udf("array<struct<start: int, end: int, digest: bigint>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [np.empty((3, 0), np.int64), *(stretches(t.as_py(), least_words, line_words) for t in texts)]
        start, end, digest = np.concatenate(found, axis=1)
        rows = pa.StructArray.from_arrays([start.astype(np.int32), end.astype(np.int32), digest], fields=list(_STRETCH))
        return pa.ListArray.from_arrays(np.cumsum([f.shape[1] for f in found], dtype=np.int32), rows)

    cut = staged(docs.where(F.length("text") > 0).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), hashed(F.col("text").cast("binary")).alias("stretches")), "passages")
    digests = cut.select(F.explode("stretches.digest").alias("digest"))
    repeated = staged(digests.groupBy("digest").count().where("count > 1").select("digest"), "passages")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "start", "end")
    hits = staged(cut.select("doc_id", "text_hash", F.inline("stretches")).join(repeated, "digest"), "passages")
    first = staged(hits.groupBy("digest").agg(F.min(place).alias("first")), "passages")
    # A copy that overlaps the first occurrence stays, or that would lose a part.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = hits.join(first, "digest").where(~(same & (F.col("start") < F.col("first.end"))))

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merged(repeats: pa.Array) -> pa.Array:
        return _merged(repeats)

    each = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    return each.select("doc_id", "text_hash", merged("repeats").alias("removed"))


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """``docs`` with later copies of passages cut out of ``text``, plus ``removed``: their (start, end) in the original.

    Every row stays, with an empty ``removed`` where nothing was cut; null texts stay null.
    A column named ``removed`` is replaced.
    """

    @F.arrow_udf("string")
    def cut_out(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([_without(t, r) if r else t for t, r in zip(texts.to_pylist(), removed.to_pylist())], type=pa.string())

    spans = staged(repeated_passages(docs, least_words, line_words), "passages").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    docs = docs.drop("removed")
    same = docs["doc_id"].eqNullSafe(spans["_doc"]) & (F.xxhash64(docs["text"]) == spans["_hash"])
    found = docs.join(spans, same, "left")
    nothing = F.array().cast("array<struct<start: int, end: int>>")
    return found.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(cut_out("text", "_removed"))) \
        .withColumn("removed", F.coalesce("_removed", nothing)).drop("_doc", "_hash", "_removed")
