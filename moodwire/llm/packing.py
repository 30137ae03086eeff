"""Packing tokenised documents into training sequences of a fixed number of tokens.

A document longer than one sequence is cut into full sequences and a remainder; nothing else
is cut. Remainders are placed by the sum-of-squares rule: of all open sequences that have room,
a piece goes where the sum of squared counts of open sequences per residual gap becomes
smallest. That keeps gaps of many sizes available, so later pieces find one that fits.
"""

from __future__ import annotations

import gc
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import staged

SEQUENCE_TOKENS = 2048
# Pieces packed together. The loss from sequences left open at the end shrinks with this number.
GROUP_PIECES = 100_000
# Words remembered per Python worker, about 200 bytes each.
MEMO_WORDS = 800_000
_BATCH_PARTS = 256
# Texts tokenised together: the more, the fewer of their words are new or looked up again.
_BATCH_BYTES = 12_000_000

# Python counts these four control characters as white space, tokenizers do not.
_SEPARATORS, _SPACE = regex.compile("[\x1c-\x1f]"), regex.compile(r"[^\S\x1c-\x1f]+")
# Latin words without an apostrophe: normalising does not change where these are cut. Others are tokenised whole.
_PLAIN = regex.compile("[\x21-\x26\x28-\u012f\u0131-\u017e\u0180-\u024f]+")

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """A tokenizer that drops white space, so that a text's ids are its words' ids in a row.

    Many texts are split at once and only their different words looked at. Ids of a word are
    remembered as packed unsigned 32-bit integers. A new word is cut where the tokenizer's own
    pattern cuts it, and only parts not seen before are tokenised, many at once; a part's ids end
    with the one token that marks a word end.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        cuts = rules["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(cuts[0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")
        vocabulary, suffix = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        cuts[0] = {"type": "WhitespaceSplit"}
        self.of_parts = Tokenizer.from_str(json.dumps(rules))  # for parts that are cut already
        self.known: dict[str, bytes] = {}
        gc.set_threshold(200_000)  # the memo's many small objects form no cycles

    def _one_by_one(self, words: list[str]) -> None:
        for word, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        special = self.special.search if self.special.search(" ".join(words)) else lambda word: None
        plain = [w for w in words if _PLAIN.fullmatch(w) and not special(w)]
        cuts = list(map(self.parts.findall, plain))
        new = list(set(chain.from_iterable(cuts)).difference(self.known))
        for at in range(0, len(new), _BATCH_PARTS):
            some = new[at:at + _BATCH_PARTS]
            ids = np.array(self.of_parts.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(ends) == len(some):
                packed, ends = ids.tobytes(), ends.tolist()
                self.known.update(zip(some, (packed[a:b] for a, b in zip([0, *ends], ends))))
            else:
                self._one_by_one(some)
        self.known.update((w, b"".join([self.known[c] for c in cut])) for w, cut in zip(plain, cuts) if len(cut) != 1 or cut[0] != w)
        if len(plain) < len(words):
            self._one_by_one(list(set(words).difference(plain)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if any(map(_SEPARATORS.search, texts)):
            split = pa.array([_SPACE.split(t) for t in texts], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MEMO_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}  # words met again are the frequent ones
        self._learn(new)
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per definition and Python worker."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts (null: empty), end each with ``end_id`` and cut at ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it), length, and
    ids as packed little-endian unsigned 32-bit integers. ``definition`` must be a tokenizer that
    drops white space. Rows without a doc_id and repeated rows are packed like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            starts = np.flatnonzero(np.diff(size // _BATCH_BYTES, prepend=-1)).tolist()
            for at, to in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(at, to - at)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc, n, start // 4, len(own) // 4, own))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths, in the order given, into bins of ``capacity``; returns bin and offset of each."""
    open_bins = defaultdict(list)  # by residual gap
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths):
        # Moving a bin from gap g to g - size changes the sum by 2 (count[g - size] - count[g]) + 2;
        # a closed bin (gap 0) and a bin not yet opened (gap = capacity) do not count.
        change = 2 * (count[:capacity - size + 1] - count[size:]) + 2
        change[0] -= 1
        change[count[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * count[capacity - size] + 1 if size < capacity else 0
        gap = int(np.argmin(change)) + size
        if gap == capacity:
            own, made = made, made + 1
        else:
            own = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = own, capacity - gap
        if gap > size:
            open_bins[gap - size].append(own)
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset (its place there, without gaps from 0) to every piece.

    Pieces (doc_id, piece, length and any others, at most ``capacity`` long) are dealt evenly
    over ``groups`` by a hash of ``key``, so no document or source gathers in one task; each
    group is packed longest first. The result depends on the rows alone, not on their order.
    """
    order = list(dict.fromkeys(["length", "doc_id", "piece", *key]))

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ascending=[c != "length" for c in order], kind="stable")
        bins, offsets = sum_of_squares(rows["length"].tolist(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents: the pieces with their ids, sequence_id and offset.

    Pieces are written once with a row number, which deals them evenly even if many documents
    share a doc_id or have none. Only their lengths are gathered for packing, not their ids.
    """
    numbered = token_pieces(docs, definition, capacity=capacity).withColumn("row", F.monotonically_increasing_id())
    pieces = staged(numbered, "packing")
    groups = 1 + pieces.count() // GROUP_PIECES
    placed = pack(pieces.select("row", "doc_id", "piece", "length"), groups, capacity, key=("row",))
    return pieces.join(placed.select("row", "sequence_id", "offset"), "row").drop("row")
