"""Finding licence texts and notices in documents.

Templates are short, well-known licence texts. Word triples picked from each by winnowing (the
smallest hash of every few in a row) form an inverted index. A document's triples found there
name candidate templates and where they would start; a banded alignment of template and document
words then tells how much of the template is there and where.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import per_text

GRAM, WINDOW = 3, 3
BAND = 12  # words that may be added or missing on the way
LEAST_COVERAGE = 0.8
SUPPORT = 0.2  # share of a template's triples that must agree on a place before it is aligned there

_TOKEN = re.compile(r"[^\W_]+")
_MATCH = pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])


def read_templates() -> dict[str, tuple[str, ...]]:
    """The bundled templates by name: the text, then the phrases that tell its licence and version from others."""
    parts = files("moodwire.llm").joinpath("license_templates.txt").read_text(encoding="utf-8").split("== ")[1:]
    found = {}
    for part in parts:
        head, _, body = part.partition("\n")
        name, *phrases = head.split(" | ")
        found[name] = (body.strip(), *phrases)
    return found


def winnow(tokens: list[str]) -> set[int]:
    """Positions of the word triples that stand for a text: the smallest hash of each window."""
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + GRAM])) for i in range(len(tokens) - GRAM + 1)]
    return {min(range(at, min(at + WINDOW, len(hashes))), key=hashes.__getitem__) for at in range(max(1, len(hashes) - WINDOW + 1))}


class TemplateIndex:
    """Inverted index from winnowed word triples to templates and positions."""

    def __init__(self, templates: dict[str, tuple[str, ...]]) -> None:
        self.words = {name: _TOKEN.findall(body.lower()) for name, (body, *_) in templates.items()}
        self.telling = {name: [f" {p} " for p in phrases] for name, (_, *phrases) in templates.items()}
        self.index, self.needed = defaultdict(list), {}
        for name, tokens in self.words.items():
            chosen = winnow(tokens)
            self.needed[name] = max(1, int(SUPPORT * len(chosen)))
            for at in chosen:
                self.index[tuple(tokens[at:at + GRAM])].append((name, at))

    def band(self, name: str) -> int:
        """Words that may be added or missing on the way; more in long texts."""
        return BAND + len(self.words[name]) // 200

    def candidates(self, tokens: list[str]) -> dict[str, list[int]]:
        """Per template, the places where it would start in the document: those that enough of its triples agree on, one within a band."""
        found = defaultdict(list)
        known = self.index
        for at, gram in enumerate(zip(tokens, tokens[1:], tokens[2:])):
            if gram in known:
                for name, inside in known[gram]:
                    found[name].append(at - inside)
        whole, chosen = f" {' '.join(tokens)} " if found else "", {}
        for name, starts in found.items():
            if all(phrase in whole for phrase in self.telling[name]):
                starts.sort()
                chosen[name] = []
                for i, start in enumerate(starts):
                    apart = not chosen[name] or start > chosen[name][-1] + self.band(name)
                    if apart and bisect_right(starts, start + self.band(name)) - i >= self.needed[name]:
                        chosen[name].append(start)
        return chosen


def align(template: list[str], tokens: list[str], start: int, stop: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of template and document words before ``stop``, within ``band`` of ``start``'s diagonal.

    Returns the matched words and the first and last document word matched.
    """
    none = (0, -1, -1)
    above = [none] * (2 * band + 2)
    for i, word in enumerate(template):
        row, left = [], none
        for shift in range(2 * band + 1):
            at = start + i + shift - band
            best = max(left, above[shift + 1], key=lambda m: (m[0], m[1]))
            if 0 <= at < stop and tokens[at] == word:
                n, first, _ = above[shift]
                best = max(best, (n + 1, first if n else at, at), key=lambda m: (m[0], m[1]))
            row.append(best)
            left = best
        above = [*row, none]
    return max(above, key=lambda m: (m[0], m[1]))


def find_licences(text: bytes, index: TemplateIndex, least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) of every occurrence; offsets count characters of the text.

    Coverage is the matched share of the template's words; its telling phrases must
    all be there. Each stretch of a document is reported
    once, for the template that matches most words there.
    """
    written = text.decode("utf-8", "replace")
    tokens = _TOKEN.findall(written.lower())
    hits = []
    for name, starts in index.candidates(tokens).items():
        template, band = index.words[name], index.band(name)
        for start in starts:
            n, first, end = align(template, tokens, start, len(tokens), band)
            while n >= least * len(template):
                stretch = f" {' '.join(tokens[first:end + 1])} "
                if all(phrase in stretch for phrase in index.telling[name]):
                    hits.append((n, name, n / len(template), first, end))
                if first - (start - band) < least * len(template):
                    break  # no room for an earlier copy
                # The last of several copies in reach is found first.
                n, first, end = align(template, tokens, start, first, band)
    if not hits:
        return []
    spans = [m.span() for m in _TOKEN.finditer(written)]
    taken, out = [], []
    for n, name, coverage, first, end in sorted(hits, key=lambda h: (-h[0], -h[2], h[1], h[3])):
        at = bisect_left(taken, (first, end))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or taken[at][0] > end):
            taken.insert(at, (first, end))
            out.append((name, coverage, spans[first][0], spans[end][1]))
    return sorted(out, key=lambda m: m[2])


@lru_cache(maxsize=2)
def _index(templates: tuple[tuple[str, tuple[str, ...]], ...]) -> TemplateIndex:
    return TemplateIndex(dict(templates))


def scan_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """(doc_id, licence, coverage, start, end) of every licence text found; documents without one give no row.

    Null and empty texts hold none; repeated rows each give theirs, and of equally good matches of one stretch the first by name counts.
    ``templates`` (name to text and telling phrases) must be few: their index is held by every worker.
    """
    fixed = tuple(sorted((templates or read_templates()).items()))
    kind = "array<struct<licence: string, coverage: double, start: int, end: int>>"
    found = per_text(lambda t: find_licences(t, _index(fixed), least), kind, pa.list_(_MATCH))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
