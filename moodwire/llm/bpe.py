"""Byte-level byte-pair encoding and decoding with a public rank file.

A text is cut by the tokenizer's split pattern and each match is encoded on its own. Instead of
replaying merges from single bytes, the encoder walks left to right and takes the longest token
that fits. A sequence of tokens is what the merges would have produced exactly when every two
neighbours are compatible, i.e. no merge across their seam would have come earlier. When no
token fits, the walk steps back one token and never tries that position again, so the work is
linear in the text. Compatibility of token pairs and the ids of whole matches are remembered.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries kept per Python worker before a memo starts afresh; about 150 MB in all.
MEMO_ENTRIES = 500_000


_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


def basic_plane_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for Python's own, faster ``re``: letters, numbers and white space are spelled out.

    Finds the same matches in texts without characters beyond U+FFFF; those are not in its classes.
    The only classes a pattern may name are these three.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def spelled(name: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(name + "+", every))

    classes = {name: spelled(name) for name in (r"\p{L}", r"\p{N}", r"\s")}

    def spell(found: re.Match) -> str:
        part = found[0]
        if part == r"\S":
            return f"[^{classes[r'\s']}]"
        if part in classes:
            return f"[{classes[part]}]"
        for name, members in classes.items():  # a set in brackets
            part = part.replace(name, members)
        return part

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{[LN]\}|\\[sS]", spell, pattern))


class _Memo(dict):
    """A dictionary that computes missing entries and starts afresh when full."""

    def __init__(self, compute, limit: int = MEMO_ENTRIES) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairCodec:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.never = max(self.tokens) + 1
        self.longest = max(map(len, self.ranks))
        self.split, self.split_basic = regex.compile(pattern), basic_plane_pattern(pattern)
        # The automaton works on str, so each byte stands as the Latin-1 character of its value.
        # It holds every beginning of a token, with the longest token within that beginning.
        self.text = {rank: token.decode("latin-1") for rank, token in self.tokens.items()}
        by_text = {token: rank for rank, token in self.text.items()}
        self.trie = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # the next shorter token that a token begins with, or -1
        for token in sorted(by_text):
            inner = -1
            for size in range(1, len(token) + 1):
                found = by_text.get(token[:size], -1)
                if found >= 0:
                    self.shorter[found], inner = inner, found
                self.trie.add_word(token[:size], inner)
        gc.set_threshold(200_000)  # the memos' many small objects form no cycles
        self.halves = _Memo(self._halves)
        self.compatible = _Memo(self._compatible)
        self.matches = _Memo(lambda match: array("I", self.encode_match(match.encode())).tobytes())
        self.by_id = [self.tokens.get(i) for i in range(self.never)]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [bytes([b]) for b in self.tokens[token]]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], self.never))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens yields exactly these two.

        Walks back through the merges that built them. ``left`` and ``right`` meet at the seam
        until the earlier of their own next merges; a merge of both before that breaks the pair.
        """
        left, right = pair
        left_until = right_until = self.never
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], self.never)
            # Of equal merges the leftmost comes first: the left part's own merge wins a tie.
            if joined < left_until and joined <= right_until and joined < self.never:
                return False
            left_parts, right_parts = self.halves[left], self.halves[right]
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or (left_parts is not None and left > right):
                left, left_until = left_parts[1], left
            else:
                right, right_until = right_parts[0], right

    def encode_match(self, match: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(match)
        if whole is not None:
            return [whole]
        piece, size, text = match.decode("latin-1"), len(match), self.text
        reach, best, compatible, longest = self.trie.longest_prefix, self.trie.get, self.compatible, self.longest
        ids: list[int] = []
        at, dead = 0, set()
        token = best(piece[:reach(piece[:longest])], -1)
        while at < size:
            last = ids[-1] if ids else -1
            while token >= 0:
                end = at + len(text[token])
                if end not in dead and (last < 0 or compatible[last, token]):
                    break
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at = end
                ahead = piece[at:at + longest]
                token = best(ahead[:reach(ahead)], -1)
            elif ids:
                dead.add(at)
                token = ids.pop()
                at -= len(text[token])
            else:
                raise ValueError("the rank file lacks single bytes that this text needs")
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text as packed unsigned 32-bit integers; bytes that are not UTF-8 count as U+FFFD."""
        characters = text.decode("utf-8", "replace")
        split = self.split if _BEYOND_BASIC_PLANE.search(characters) else self.split_basic
        return b"".join(map(self.matches.__getitem__, split.findall(characters)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    """One codec per rank file and Python worker."""
    return BytePairCodec(rank_file)


def read_rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's bytes, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_column(spark: SparkSession, rank_file: bytes, column: str = "text") -> Column:
    """Token ids (array of int) of each whole text. Null and empty texts give an empty array.

    The rank file (about 1 MB, whatever the corpus) is broadcast once.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = codec(shared.value)
        rows = [encoder.encode(t.as_py() or b"") for t in texts]
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode(F.col(column).cast("binary"))


def decode_column(spark: SparkSession, rank_file: bytes, column: str = "ids") -> Column:
    """The bytes that each array of token ids stands for; null gives empty bytes."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = codec(shared.value)
        numbers = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        return pa.array([decoder.decode(numbers[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], type=pa.binary())

    return decode(F.col(column))
