"""Suffix arrays and removal of repeated strings against plain searches, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from moodwire.llm import substrings
from moodwire.llm.suffixes import common_prefixes, sort_suffixes


def test_suffixes_and_common_prefixes_equal_a_plain_sort():
    rng = random.Random(1)
    for _ in range(500):
        texts = [[rng.randrange(1, rng.choice([2, 3, 9])) for _ in range(rng.choice([0, 1, 2, 5, 30]))] + [0] for _ in range(rng.randrange(1, 5))]
        text, owner = np.array(sum(texts, [])), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        firsts = np.cumsum([0, *map(len, texts)])
        expected = [int(f) + i for f, t in zip(firsts, texts) for i in sorted(range(len(t)), key=lambda i: t[i:])]
        array = sort_suffixes(text, owner)
        assert array.tolist() == expected
        room = np.concatenate([np.arange(len(t))[::-1] for t in texts])
        found = common_prefixes(text, owner, array, room)
        for a, b in zip(expected, expected[1:]):
            same = 0
            while owner[a] == owner[b] and text[a + same] == text[b + same] != 0:
                same += 1
            assert found[b] == same


def plain_removal(docs: list[tuple]) -> dict:
    """Kept bytes per doc_id; ids are unique or come with equal texts."""
    seen, kept = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        kept[doc_id] = (bytes(b for i, b in enumerate(data) if i not in gone), len(gone))
    return kept


@pytest.mark.parametrize("most", [substrings.MOST_PIECES, 1])
def test_removal_equals_a_plain_search(spark, monkeypatch, most):
    rng = random.Random(2)
    passages = ["".join(rng.choices("abc dé\n日", k=rng.randrange(60, 400))) for _ in range(12)]
    docs = [(i, "".join(rng.choice([rng.choice(passages), "".join(rng.choices("xyz ü", k=50)), "-" * rng.randrange(250)]) for _ in range(rng.randrange(8))))
            for i in range(-3, 120)]
    docs += [(200, None), (201, ""), (None, passages[0] + "!"), (202, passages[1][:99]), (203, "a" * 9_000), (204, "ab" * 5_000), (205, docs[9][1]), docs[7], docs[7]]
    monkeypatch.setattr(substrings, "MOST_PIECES", most)
    monkeypatch.setattr(substrings, "TASK_PIECES", 200)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as removed", "1 as version", "2 as anchor").repartition(5)
    found = substrings.remove_repeated_strings(rows).collect()
    expected = plain_removal(docs)
    assert len(found) == len(docs)
    for r in found:
        assert (bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) == expected[r["doc_id"]], r["doc_id"]
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def test_a_text_that_repeats_only_itself_is_cut(spark):
    docs = [(1, "-" * 300), (2, "so it goes, " * 40), (3, "".join(map(chr, range(200, 330)))), (4, "ab" * 55)]
    found = substrings.remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = plain_removal(docs)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {doc_id: kept for doc_id, (kept, _) in expected.items()}
    assert [expected[d][1] for d in (1, 2, 3, 4)] == [299, 468, 0, 108]


def test_stretches_repeated_within_one_text_are_found(spark):
    docs = spark.createDataFrame([(1, "abc" * 50, 7)], "doc_id long, text string, _version long")
    covered = {i for r in substrings.repeated_stretches(docs).collect() for i in range(r["start"], r["end"])}
    assert covered == set(range(3, 150))


def test_pieces_left_unsorted_never_repeat_a_string():
    rng = random.Random(3)
    for _ in range(2_000):
        period = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        piece = (period * 200)[:rng.randrange(100, 190)].encode()
        if rng.random() < 0.5:
            at = rng.randrange(len(piece))
            piece = piece[:at] + b"x" + piece[at + 1:]
        strings = [piece[i:i + 100] for i in range(len(piece) - 99)]
        assert substrings._may_repeat(piece) or len(set(strings)) == len(strings)


def test_no_documents_give_no_rows(spark):
    assert substrings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
