"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm import bpe, licences, neighbours, packing, passages, quality_model, quality_rules, sharding, simhash, toxicity
from moodwire.llm.components import connected_components
from moodwire.llm.labelled import fold

# Made up for the test: null, empty and blank texts, repeated rows, a null id, odd characters.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "It's  a test\n\nof 12 odd words: ñandú, 日本語 😀!"), (4, "It's  a test\n\nof 12 odd words: ñandú, 日本語 😀!"),
       (None, "no id here"), (5, "a" * 5000), (6, "one two three four five six"), (7, "ONE two three  four five six")]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with an extra column named like one the operators make."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("removed", F.lit("x")).withColumn("fingerprint", F.lit("y"))


def made_up_texts(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "velit"]) + str(rng.randrange(90)) for _ in range(rng.randrange(5, 400))) for _ in range(n)]


def test_byte_pair_ids_equal_the_merge_based_tokenizer(spark, odd):
    import tiktoken

    ranks = bpe.read_rank_file()
    merges = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.codec(ranks).ranks, special_tokens={})
    rows = odd.select("text", bpe.encode_column(spark, ranks).alias("ids")).select("*", bpe.decode_column(spark, ranks).alias("back")).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r["ids"] == merges.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("abdehinorst  '\né日1") for _ in range(rng.randrange(40)))
        assert np.frombuffer(bpe.codec(ranks).encode(text.encode()), np.uint32).tolist() == merges.encode_ordinary(text)


def test_packing_keeps_every_token_and_leaves_no_gaps(spark, odd):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    docs = odd.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(made_up_texts(60))], "doc_id long, text string")
                     .select("*", F.lit(""), F.lit("")))
    capacity = 256
    pieces = packing.token_pieces(docs, definition, capacity=capacity)
    packed = packing.pack(pieces, groups=2, capacity=capacity).collect()
    whole = Tokenizer.from_str(definition)
    expected = sorted(whole.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect())
    by_doc: dict = {}
    for r in sorted(packed, key=lambda r: r["piece"]):
        copy = sum(1 for x in packed if x is not r and (x["doc_id"], x["piece"]) == (r["doc_id"], r["piece"]))
        by_doc.setdefault(r["doc_id"], [[] for _ in range(copy + 1)])
        own = min(by_doc[r["doc_id"]], key=len)
        assert r["start"] == len(own)
        own.extend(np.frombuffer(bytes(r["ids"]), "<u4").tolist())
    assert sorted(ids for copies in by_doc.values() for ids in copies) == expected
    sequences: dict = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.05 * sum(r["length"] for r in packed) / capacity + 4


def test_packed_documents_keep_their_ids_and_spread_without_doc_ids(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    definition, texts = packing.read_tokenizer(), made_up_texts(200)
    whole = Tokenizer.from_str(definition)
    rows = packing.pack_documents(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string"), definition).collect()
    found = sorted(np.frombuffer(bytes(r["ids"]), "<u4").tolist() for r in rows if r["length"] < packing.SEQUENCE_TOKENS and not r["start"])
    expected = sorted(whole.encode(t, add_special_tokens=False).ids + [0] for t in texts)
    assert found == [ids for ids in expected if len(ids) < packing.SEQUENCE_TOKENS]
    assert len({r["sequence_id"] >> 32 for r in rows}) > 3


def test_word_tokenizer_equals_the_library_on_every_kind_of_character():
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    own, whole = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    texts = [f"a{chr(c)}b {chr(c)}." for c in range(0x3000) if chr(c).isprintable() or c < 0x100] + ["IT'S <|endoftext|>x", "é É"]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_tokenizer_looks_up_each_different_word_once():
    from tokenizers import Tokenizer

    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    definition = packing.read_tokenizer()
    own, whole = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    texts = [f"a{chr(c)}b {chr(c)}." for c in range(0x3000) if chr(c).isspace() and not 0x1C <= c <= 0x1F] + ["", " It's a b. "] + ["a b. c"] * 1_000
    own.known = Counted()
    found = own.encode(texts)
    assert own.known.lookups < 100
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_quality_measures_equal_a_plain_count(odd):
    for r in quality_rules.ledger(odd).join(odd.dropDuplicates(["doc_id"]), "doc_id").collect():
        words = (r["text"] or "").encode().split()
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(words), len(repeated), sum(len(w.decode()) for w in words))


def test_ablations_count_rules_that_reject_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_rules long")
    found = {r["rule"]: (r["failing"], r["rejected_by_it_alone"]) for r in quality_rules.ablations(rows, "standard-1").collect()}
    assert found["few_words"] == (3, 2) and found["repeated_windows"] == (1, 0) and found["symbols"] == (1, 1)


def test_shards_are_even_gapless_and_keep_copies_together(spark, odd):
    texts = made_up_texts(300)
    docs = spark.createDataFrame([(i, texts[i % 150]) for i in range(300)] + ODD, "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, shards=4).toPandas()
    assert len(rows) == docs.count()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() <= 1.05 * sizes.mean()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0


def test_one_text_with_most_of_the_rows_is_split_over_shards(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    rows = sharding.shard_by_bytes(docs, shards=5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() <= 1.05 * sizes.mean()


def test_later_copies_of_a_passage_go_and_offsets_point_to_them(spark, odd):
    passage = ". ".join(f"Alpha{i} beta gamma delta epsilon zeta" for i in range(10)) + "."
    docs = spark.createDataFrame([(1, "First doc starts. " + passage + " And ends."), (2, "Another text. " + passage + " Its own end."),
                                  (3, "Short repeat. And ends."), (4, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert passage in rows[1]["text"] and not rows[1]["removed"]
    assert rows[2]["text"] == "Another text. Its own end." and len(rows[2]["removed"]) == 1
    assert rows[3]["text"] == "Short repeat. And ends." and rows[4]["text"] is None
    assert sorted(str(r["text"]) for r in passages.remove_repeated_passages(odd).collect()) == sorted(str(t) for _, t in ODD)


def test_only_stretches_that_one_earlier_place_holds_are_removed(spark):
    names = [f"Country{i}" for i in range(24)]
    rng = random.Random(8)
    digits = ", ".join(rng.choice("01") for _ in range(400))
    texts = [*(f"We went to {a}, {b}, and home again on day {i}." for i, (a, b) in enumerate(zip(names, names[1:]))), ", ".join(names), digits]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in passages.remove_repeated_passages(docs).orderBy("doc_id").collect()] == texts


def test_a_text_that_repeats_itself_keeps_the_first_occurrence(spark):
    docs = spark.createDataFrame([(1, "again and " * 200)], "doc_id long, text string")
    kept = passages.remove_repeated_passages(docs).first()["text"].split()
    assert 20 <= len(kept) <= 60 and kept[:2] == ["again", "and"]


def test_unpunctuated_short_and_unspaced_repeats_are_removed(spark):
    rng = random.Random(9)

    def around(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    shared = [around(55) for _ in range(40)]
    docs = [(i, f"{around(30)} {s} {around(25)}") for i, s in enumerate(shared + shared)]
    # Made-up sentences: one copied as a whole line, one inside a longer line.
    chinese = "我们昨天在城外的小山上看见了三只白色的鸟它们一直飞到天黑以后才回到河边的树林里去休息"
    docs += [(100, "One.\nA short line\nTwo."), (101, "Three.\nA short line\nFour."),
             (102, f"他说。{chinese}。好"), (103, f"她又说。{chinese}。不好")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert passages.remove_repeated_passages(docs).where("doc_id = 101").first()["text"] == "Three.\nA short line\nFour."  # unless asked for
    rows = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs, line_words=1).collect()}
    assert not any(rows[i]["removed"] for i in [*range(40), 100, 102])
    left = [len(rows[40 + i]["text"].split()) for i in range(40)]
    assert max(left) < 55 + 30 and all(rows[40 + i]["removed"] for i in range(40))
    assert rows[101]["text"] == "Three.\nFour." and rows[103]["text"] == "她又说。不好"


def test_near_duplicate_groups_equal_all_pairs(spark, odd):
    texts = made_up_texts(120)
    near = [t.rsplit(" ", 1)[0] + " changed" for t in texts[:60]] + texts[60:80]
    docs = spark.createDataFrame(ODD + [(100 + i, t) for i, t in enumerate(texts + near)], "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = sorted({r["fingerprint"] for r in rows})
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= simhash.MAX_DISTANCE and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    for r in rows:
        ids = [x["doc_id"] for x in rows if group[x["fingerprint"]] == group[r["fingerprint"]] and x["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    kept = simhash.keep_one_per_group(docs).collect()
    assert len(kept) == len({simhash.fingerprint((r["text"] or "").encode()) and group[simhash.fingerprint((r["text"] or "").encode())] for r in docs.collect()})


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1040)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1040)}}


def test_neighbours_find_nearly_all_of_the_exact_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[1000:1100] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = exact @ exact[query]
        best = [i for i in sorted(range(1500), key=lambda i: (-scores[i], i)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert list(own.sort_values("rank")["score"]) == sorted(own["score"], reverse=True)
    assert found["query_id"].nunique() == 75 and hits >= 0.95 * 750


def test_licence_notices_are_found_where_they_are(spark, odd):
    mit = licences.read_templates()["MIT"][0]
    text = "Some words first. " + mit.replace("sublicense", "sub license").replace("\n", "  ") + " Licensed under CC BY-NC 4.0. The end."
    docs = spark.createDataFrame([(1, text), (2, "The software is provided with the general public in mind."), (3, None)], "doc_id long, text string")
    found = licences.scan_licences(docs).orderBy("start").collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(1, "MIT"), (1, "CC-BY-NC-4.0 notice")]
    assert found[0]["coverage"] > 0.95 and text[found[1]["start"]:found[1]["end"]] == "Licensed under CC BY-NC 4.0"
    assert licences.scan_licences(odd).count() == 0


def test_licences_are_told_apart_and_every_copy_is_found():
    templates = licences.read_templates()
    index = licences.TemplateIndex(templates)

    def found(text: str) -> list[str]:
        return [m[0] for m in licences.find_licences(text.encode(), index)]

    assert found("This work is licensed under the GNU General Public License, version 2.") == []
    assert found("Licensed under the Apache License, Version 1.0.") == []
    assert found("This work is licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0 notice"]
    assert found("Released under the MIT License. " * 4) == ["MIT notice"] * 4
    for name, (body, *_) in templates.items():
        assert found(body) == [name], name


def test_licence_scan_stays_fast_on_long_repeats():
    import time

    index, start = licences.TemplateIndex(licences.read_templates()), time.perf_counter()
    for phrase in ("under the terms of the ", "this work is licensed under the gnu general public license ", "the software is provided as is "):
        assert licences.find_licences((phrase * (160_000 // len(phrase.split()))).encode(), index) == []
    assert time.perf_counter() - start < 6


def test_no_documents_hold_no_licences(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("module", "label", "folds", "threshold"), [(quality_model, "quality", 3, 0.5), (toxicity, "toxic", 4, 0.3)])
def test_classifiers_hold_on_labels_they_have_not_seen(spark, sf001, module, label, folds, threshold):
    docs, labels = (spark.read.parquet(f"{sf001}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = module.fit(docs, labels, fold(folds) != 1)
    held = docs.join(labels.where(f"{label} is not null"), "doc_id").where(fold(folds) == 1)
    rows = held.select(label, module.score_column(docs, model).alias("score")).toPandas()
    right = (rows["score"] >= threshold) == (rows[label] == 1)
    assert right.mean() > 0.95 and right[rows[label] == 1].mean() > 0.8


@pytest.mark.parametrize(("module", "label"), [(quality_model, "quality"), (toxicity, "toxic")])
def test_classifiers_without_usable_labels_give_one_score(spark, odd, module, label):
    labels = spark.createDataFrame([(4, None), (None, 1)], f"doc_id long, {label} int")
    model = module.fit(odd, labels, F.lit(True))
    scores = {r[0] for r in odd.select(module.score_column(odd, model)).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_digests_are_over_whole_texts(spark, sf0001):
    from moodwire.llm.queries import encode_documents

    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    for r in encode_documents(spark, sf0001).collect():
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_every_stage_of_the_pipeline_takes_odd_and_empty_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(i, t, None, None, None) for i, t in ODD]
    for own in (docs.limit(0), docs.union(spark.createDataFrame(rows, docs.schema))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, own, sf0001).columns == docs.columns
            assert stage(spark, own, sf0001).count() <= own.count()
        assert corpus_pipeline.STAGES[-1][1](spark, own, sf0001).count() >= own.count()


def test_faster_split_finds_the_same_matches():
    import random

    import regex

    from moodwire.llm.bpe import SPLIT_PATTERN, basic_plane_pattern

    # Made-up texts of letters, marks, digits and all kinds of white space.
    characters = [*map(chr, [*range(0x300), *range(0x660, 0x66A), *range(0x2000, 0x2030), 0x3000, 0x6F22, 0xFFFD]), "'s", "  "]
    draw, fast, plain = random.Random(5), basic_plane_pattern(SPLIT_PATTERN), regex.compile(SPLIT_PATTERN)
    for _ in range(5000):
        text = "".join(draw.choices(characters, k=12))
        assert fast.findall(text) == plain.findall(text)
