"""Toxicity by compression: does a text compress better with toxic or with ordinary language?

Two zstandard dictionaries are built, one from words typical of toxic texts and one from
ordinary text. Every word of a text is a window, compressed with each. Words stand in a fixed
frame, in the dictionaries and in the windows, so a known word costs one match, whatever its
length, and an unknown one costs its letters as well. A window counts as toxic when it is short
enough with the toxic dictionary and enough shorter than with the ordinary one; both thresholds,
and what a number of such windows says about a text, are calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import per_text, staged
from moodwire.llm.labelled import labelled_sample

# Labelled texts used for fitting, per class.
SAMPLE_PER_CLASS = 6_000
DICTIONARY_WORDS = 2_000
LEVEL = 12
MEMO_WORDS = 600_000
MOST_COUNTED = 4  # more toxic windows say no more
_FRAME = b"\n" * 8
_WORD = re.compile(r"[^\W\d_]+")
# A word is typical of toxic texts if so many, and this share of them, have it, so many times more often.
_LEAST_TEXTS, _LEAST_SHARE, _TIMES = 3, 0.005, 15.0


def windows(text: bytes) -> list[str]:
    """The lower-cased words (letters only) of a text."""
    return _WORD.findall(text.decode("utf-8", "replace").lower())


class _Lengths(dict):
    """Compressed length of a word with the toxic and with the ordinary dictionary, remembered."""

    def __init__(self, dictionaries: tuple[bytes, bytes]) -> None:
        super().__init__()
        self.compressors = []
        for content in dictionaries:
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            options = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=64, dict_size=len(content), min_match=3,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            d.precompute_compress(compression_params=options)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=d, compression_params=options))

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        framed = _FRAME + word.encode() + _FRAME
        value = self[word] = tuple(len(c.compress(framed)) for c in self.compressors)
        return value


@lru_cache(maxsize=4)
def _lengths(dictionaries: tuple[bytes, bytes]) -> _Lengths:
    return _Lengths(dictionaries)


def _dictionary(chosen: list[str]) -> bytes:
    return _FRAME + _FRAME.join(w.encode() for w in chosen) + _FRAME


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the two window thresholds, and P(toxic) by number of toxic windows."""

    dictionaries: tuple[bytes, bytes]
    most: int = 0
    margin: int = 0
    chances: tuple[float, ...] = (0.0,)

    def toxic_windows(self, text: bytes) -> int:
        known, most, margin = _lengths(self.dictionaries), self.most, self.margin
        return sum(t <= most and o - t >= margin for t, o in map(known.__getitem__, windows(text)))

    def score(self, text: bytes) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return self.chances[min(self.toxic_windows(text), len(self.chances) - 1)]


def _typical_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and the commonest others of ordinary texts; at most DICTIONARY_WORDS each."""
    own = per_text(lambda t: sorted(set(windows(t))), "array<string>", pa.list_(pa.string()))
    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    words = sample.select("label", F.explode(own).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    times = (F.col("toxic") / n[1]) / ((F.col("ordinary") + 0.5) / n[0])
    least = max(_LEAST_TEXTS, _LEAST_SHARE * n[1])
    typical = (F.col("toxic") >= least) & (times >= min(_TIMES, least / n[1] * n[0] / 0.5))
    toxic = words.where(typical).orderBy(F.desc("toxic"), "word").limit(DICTIONARY_WORDS).collect()
    common = words.where(~typical).orderBy(F.desc("ordinary"), "word").limit(DICTIONARY_WORDS).collect()
    # The end of a dictionary is the cheapest to refer to.
    return [r["word"] for r in reversed(toxic)], [r["word"] for r in reversed(common)]


def _calibrated(aside: DataFrame, dictionaries: tuple[bytes, bytes], shortest: int, share: float) -> ToxicityModel:
    """The thresholds that best separate the labelled texts set aside, and P(toxic) by toxic windows found.

    ``shortest`` is the compressed length of a word in the toxic dictionary, ``share`` the share
    of toxic texts outside the sample, whose classes are balanced.
    """
    options = [(shortest + more, margin) for more in range(3) for margin in range(1, 8)]

    def counts(text: bytes) -> list[int]:
        lengths = Counter(map(_lengths(dictionaries).__getitem__, windows(text)))
        return [min(MOST_COUNTED, sum(n for (t, o), n in lengths.items() if t <= most and o - t >= margin)) for most, margin in options]

    rows = aside.select("label", F.posexplode(per_text(counts, "array<int>", pa.list_(pa.int32()))).alias("option", "found"))
    table = np.zeros((len(options), 2, MOST_COUNTED + 1))
    for r in rows.groupBy("option", "label", "found").count().collect():
        table[r["option"], r["label"], r["found"]] = r["count"]
    prior = np.array([1 - share, share])[:, None]
    best = None
    for option, seen in zip(options, table):
        joint = prior * (seen / seen.sum(1, keepdims=True))
        hit, false = joint[1, 1:].sum(), joint[0, 1:].sum()
        quality = 2 * hit / (hit + false + share)
        if best is None or quality > best[0]:
            smooth = prior * ((seen + 0.5 / (MOST_COUNTED + 1)) / (seen.sum(1, keepdims=True) + 0.5))
            chances = np.maximum.accumulate(smooth[1] / smooth.sum(0))
            best = quality, option, tuple(map(float, chances))
    return ToxicityModel(dictionaries, *best[1], best[2])


def fit(docs: DataFrame, labels: DataFrame, training: Column, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts for which ``training`` (over ``labels``) holds.

    Thresholds are set on a third of the sample with dictionaries from the rest; then the
    dictionaries are built from all of it. If a class is missing, or no word is typical of toxic
    texts, every text scores the share of toxic labels seen, or 0.
    """
    known = labels.where(training & F.col("doc_id").isNotNull()).groupBy(label).count().collect()
    count = {r[label]: r["count"] for r in known}
    share = count.get(1, 0) / max(1, count.get(0, 0) + count.get(1, 0))
    sample = staged(labelled_sample(docs, labels, label, per_class, training), "toxicity")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(3)) == 0
    groups = sample.select(aside.alias("aside"), "label").distinct().count()
    toxic, common = _typical_words(sample.where(~aside)) if groups == 4 else ([], [])
    if not toxic:
        return ToxicityModel((_FRAME, _FRAME), chances=(share,))
    dictionaries = _dictionary(toxic), _dictionary(common)
    shortest = min(_lengths(dictionaries)[word][0] for word in toxic)
    model = _calibrated(sample.where(aside), dictionaries, shortest, share)
    return replace(model, dictionaries=tuple(map(_dictionary, _typical_words(sample))))


def score_column(docs: DataFrame, model: ToxicityModel, column: str = "text") -> Column:
    """Toxicity score of each whole text of ``docs``; null and empty texts have no toxic windows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(lambda t: shared.value.score(t), "double", pa.float64(), column)
