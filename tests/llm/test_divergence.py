"""Source divergence against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from moodwire.llm import divergence


def plain_audit(docs: list[tuple], documents: int, top: int) -> set[tuple]:
    docs = [tuple(v or "" for v in d) for d in docs]
    terms = [[re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)] for _, _, text in docs]
    found = set()
    for lang in {d[0] for d in docs}:
        own = [(d[1], t) for d, t in zip(docs, terms) if d[0] == lang]
        seen = Counter(w for _, t in own for w in set(t))
        kept = sorted(w for w, n in seen.items() if n >= documents)

        def shares(source=None):
            counts = Counter(w for s, t in own for w in t if source is None or s == source)
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}, counts

        whole, sources = shares()[0], {s for s, _ in own}
        for s in sources:
            p, counts = shares(s)
            pairs = [(sum(abs(p[w] - q[w]) for w in kept), o) for o in sources - {s} for q in [shares(o)[0]]]
            more = [(p[w] - whole[w], w) for w in kept if counts[w] and p[w] > whole[w]]
            for part, rows in (("pair", pairs), ("term", more)):
                ranked = sorted(rows, key=lambda r: (-r[0], r[1].encode()))
                found |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= top}
    return found


@pytest.mark.parametrize("cells", [divergence.CELLS, 40])
def test_audit_equals_plain_counting(spark, monkeypatch, cells):
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "日本", "x", "𝔸b", "ｚ", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8))]
    docs = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "c", None, "é"]),
             " 1_2 ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=rng.randrange(60)))) for _ in range(300)]
    docs += [("en", "a", None), ("de", "only", "beta beta"), ("de", "other", ""), ("en", "a", "Alpha " * 20_000), *docs[:40]]
    monkeypatch.setattr(divergence, "DOCUMENTS", 9)
    monkeypatch.setattr(divergence, "TOP_TERMS", 6)
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence.skyband, "__defaults__", (6,))
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rows = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n").repartition(4)
    result = divergence.audit_sources(rows).collect()
    assert len(result) == len(set(map(tuple, result)))
    assert set(map(tuple, result)) == plain_audit(docs, 9, 6)


def test_no_documents_give_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_skyband_keeps_all_that_few_dominate():
    rng = random.Random(9)
    rows = [("en", "a", f"t{i:03}", rng.randrange(1, 12), rng.randrange(12, 30)) for i in range(400)]
    rng.shuffle(rows)
    kept = list(divergence.skyband(sorted(rows, key=lambda r: (-r[3], r[4], r[2])), 5))
    assert set(kept) == {r for r in rows if sum(o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows) < 5}
