"""Edge cases of the row-level operators, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodwire.functions import scoring as S
from moodwire.operators import corpus as C
from moodwire.operators.events import (build_events, clean_review_text, decode_events, encode_json, fill_channel,
                                       fill_customer_id, RAW_EVENT_FIELDS)
from moodwire.operators.validate import validate_raw_events

LINES = [
    (b"__label__2 Works well", ("Works well", "positive")),
    (b"\t__label__1   Broke fast \t", ("Broke fast", "negative")),
    (b"__label__2tight", ("tight", "positive")),
    (b"__label__10 y", ("0 y", "negative")),
    (b"__label__1 a __label__1 b", ("a __label__1 b", "negative")),
    (b"__label__2", ("", "positive")),
    (b"__label__1 a\xffb", ("ab", "negative")),
    (b"\xc2\xa0__label__2 nbsp\xe3\x80\x80", ("nbsp", "positive")),
    (b"__label__2 cut \xe2\x82 end \xef\xbf\xbd kept", ("cut  end � kept", "positive")),
    (b"__label__3 x", None),
    (b"__LABEL__1 x", None),
    (b"plain", None),
    (b"   ", None),
    (b"", None),
]


def lines_df(spark):
    return spark.createDataFrame([(i, "f", i, b) for i, (b, _) in enumerate(LINES)],
                                 "line_id long, source_file string, line_no long, line binary")


def test_parse_labeled_lines(spark):
    got = {r.line_id: (r.text, r.label) for r in C.parse_labeled_lines(C.decode_lines(lines_df(spark))).collect()}
    want = {i: exp for i, (_, exp) in enumerate(LINES) if exp is not None}
    assert got == want


def test_decode_lines_matches_python(spark):
    got = {r.line_id: r.value for r in C.decode_lines(lines_df(spark)).collect()}
    assert got == {i: b.decode("utf-8", "ignore") for i, (b, _) in enumerate(LINES)}


def test_corpus_label_balance_law(spark):
    r = C.corpus_label_balance(lines_df(spark)).collect()[0]
    assert (r.lines, r.repaired, r.blank, r.negative, r.positive, r.empty_text) == (14, 2, 2, 4, 5, 1)
    assert r.blank + r.unlabelled + r.negative + r.positive == r.lines


@pytest.mark.parametrize("n,expected", [(0, 0), (3, 3), (9, 9), (100, 9)])
def test_sample_sizes(spark, n, expected):
    parsed = C.parse_labeled_lines(C.decode_lines(lines_df(spark)))
    assert C.sample_fixed_size(parsed, n, seed=1).count() == expected


def test_sample_equals_brute_force_and_ignores_partitioning(spark, monkeypatch):
    # Force the narrowing path on a small table.
    monkeypatch.setattr(C, "_FINAL_PICK_ROWS", 50)
    rows = spark.range(0, 20000).withColumnRenamed("id", "line_id").withColumn("text", F.lit("t"))
    h = C.draw64("sample", 5, F.col("line_id"))
    want = {r.line_id for r in rows.orderBy(h, "line_id").limit(777).collect()}
    a = {r.line_id for r in C.sample_fixed_size(rows.repartition(3), 777, seed=5).collect()}
    b = {r.line_id for r in C.sample_fixed_size(rows.repartition(11), 777, seed=5).collect()}
    assert a == want and b == want
    assert {r.line_id for r in C.sample_fixed_size(rows, 777, seed=6).collect()} != want


def test_sample_is_roughly_uniform(spark):
    rows = spark.range(0, 1000).withColumnRenamed("id", "line_id")
    counts = [0] * 10
    for seed in range(30):
        for r in C.sample_fixed_size(rows, 100, seed).collect():
            counts[r.line_id // 100] += 1
    assert all(230 < c < 370 for c in counts), counts


def test_copies_are_numbered_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(C, "_COPIES_PER_TASK", 10)
    counts = {("a", "x"): 47, ("a", None): 10, (None, None): 11, ("b", "x"): 1, ("c", "x"): 20}
    rows = spark.createDataFrame([k for k, c in counts.items() for _ in range(c)], "text string, label string").repartition(5)
    got = sorted(map(tuple, C.number_copies(rows).collect()), key=repr)
    assert got == sorted(((*k, i) for k, c in counts.items() for i in range(1, c + 1)), key=repr)
    assert C.number_copies(rows.limit(0)).count() == 0


REVIEWS = [  # made-up review rows
    (1, "  fine  ", "C042", "web"),
    (2, "ok", None, None),
    (3, "ok", "", ""),
    (4, "ok", " ", "fax"),
    (5, None, "C1", "app"),
    (6, "", "C1", "app"),
    (7, "\t ", "C1", "app"),
    (8, 'line\nbreak "quoted" \\ back, comma é 漢字 🙂', "C9", "Web"),
]


def reviews_df(spark):
    return spark.createDataFrame(REVIEWS, "row_id long, text string, customer_id string, channel string")


def test_clean_fill_and_build(spark):
    cleaned = clean_review_text(reviews_df(spark))
    assert sorted(r.row_id for r in cleaned.collect()) == [1, 2, 3, 4, 8]
    filled = fill_channel(fill_customer_id(cleaned, "row_id", 3), "row_id", 3).collect()
    by = {r.row_id: r for r in filled}
    assert (by[1].text, by[1].customer_id, by[1].channel) == ("fine", "C042", "web")
    assert (by[4].customer_id, by[4].channel) == (" ", "fax")
    for k in (2, 3):
        assert by[k].customer_id[0] == "C" and 1 <= int(by[k].customer_id[1:]) <= 999 and len(by[k].customer_id) == 4
        assert by[k].channel in ("app", "web", "email", "callcenter")
    again = {r.row_id: r for r in fill_channel(fill_customer_id(cleaned, "row_id", 3), "row_id", 3).collect()}
    assert all(again[k] == by[k] for k in by)
    ev = build_events(fill_channel(fill_customer_id(cleaned, "row_id", 3), "row_id", 3), "row_id", "run1").collect()
    assert len({e.event_id for e in ev}) == len(ev) == 5
    assert all(all(getattr(e, f) is not None for f in RAW_EVENT_FIELDS) for e in ev)
    assert all(e.metadata == {"source": "amazon_reviews_stream"} and e.timestamp_utc.endswith("+00:00") for e in ev)


def test_json_round_trip_keeps_text(spark):
    ev = build_events(fill_channel(fill_customer_id(clean_review_text(reviews_df(spark)))), "row_id", "r")
    back = decode_events(encode_json(ev, RAW_EVENT_FIELDS), keep=[])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ev.collect()), key=repr)


MESSAGES = [  # made-up topic messages, valid and broken
    (1, b"not json"), (2, b"{}"), (3, b"null"), (4, b""), (5, None), (6, b'{"event_id":"e"'), (7, b'[{"event_id":"e"}]'),
    (8, b'{"event_id":"e","text":null}'), (9, b'{"event_id":7,"text":12.5,"x":1}'),
    (10, b'{"event_id":"e","metadata":"x","text":"t"}'), (11, b'{"metadata":{"n":1,"o":{"a":[1]},"z":null}}'),
    (12, b'{"Event_ID":"e"}'), (13, b'{"event_id":"e\xff"}'),
    (14, b'{"event_id":"e","customer_id":"c","text":"","timestamp_utc":"2026-05-01 10:00"}'),
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame(MESSAGES, "msg_id long, value binary")
    got = {r.msg_id: {k: v for k, v in r.asDict().items() if k != "msg_id" and v is not None}
           for r in decode_events(df, keep=["msg_id"]).collect()}
    for k in (1, 2, 3, 4, 5, 6, 7, 12, 13):
        assert got[k] == {}, k
    assert got[8] == {"event_id": "e"}
    assert got[9] == {"event_id": "7", "text": "12.5"}
    assert got[10] == {"event_id": "e", "text": "t"}
    assert got[11] == {"metadata": {"n": "1", "o": '{"a":[1]}', "z": None}}
    v = {r.msg_id: r for r in validate_raw_events(decode_events(df, keep=["msg_id"])).collect()}
    assert v[1].errors == ["missing_event_id", "missing_customer_id", "missing_text", "bad_timestamp"]
    assert v[14].is_valid and v[14].channel == "app"


@pytest.mark.parametrize("p,pos,neg,label,score,conf", [
    (0.0, .65, .35, "negative", -1, 1.0), (0.35, .65, .35, "negative", -1, 0.65),
    (0.350001, .65, .35, "neutral", 0, 0.649999), (0.5, .65, .35, "neutral", 0, 0.5),
    (0.649999, .65, .35, "neutral", 0, 0.649999), (0.65, .65, .35, "positive", 1, 0.65),
    (1 / (1 + math.exp(-1)), .65, .35, "positive", 1, 0.731059), (0.5, .4, .6, "positive", 1, 0.5),
    (None, .65, .35, "neutral", 0, 0.0), (float("nan"), .65, .35, "neutral", 0, 0.0),
])
def test_three_way_rule_and_fallback(spark, p, pos, neg, label, score, conf):
    df = spark.createDataFrame([(p,)], "p double")
    r = df.select(*[c.alias(k) for k, c in S.prediction_columns(F.col("p"), "v1", pos, neg).items()]).first()
    assert (r.sentiment_label, r.sentiment_score) == (label, score)
    assert abs(r.confidence - conf) < 1e-6
    assert r.model_version == ("error" if p is None or p != p else "v1")


def test_churn_fields_checked_when_present(spark):
    from moodwire.operators.validate import validate_enriched_events

    docs = spark.createDataFrame(  # made-up stored documents
        [("e", "c", "t", "2026-05-01T00:00:00Z", "neutral", 0, 0.5, "v", 0.2, "low"),
         ("e", "c", "t", "2026-05-01T00:00:00Z", "neutral", 0, 0.5, "v", 1.5, "severe")],
        "event_id string, customer_id string, text string, timestamp_utc string, sentiment_label string, "
        "sentiment_score int, confidence double, model_version string, churn_risk_score double, churn_risk_label string")
    errs = [r.errors for r in validate_enriched_events(docs).collect()]
    assert sorted(errs, key=len) == [[], ["bad_churn_score", "bad_churn_label"]]


def test_corpus_text_files(spark, scratch):
    from moodwire.sources.corpus import read_corpus_text, scan_labeled_text

    # Made-up corpus text written as raw bytes, with a broken UTF-8 sequence on one line.
    spark.createDataFrame([(bytearray(b"__label__2 good\n__label__1 bad\xff line\n"),)], "b binary") \
        .selectExpr("cast(b as string) as value").coalesce(1).write.text(scratch + "/corpus")
    lines = read_corpus_text(spark, scratch + "/corpus")
    got = sorted(r.value for r in scan_labeled_text(lines).collect())
    assert got == ["", "__label__1 bad line", "__label__2 good"]


def test_single_quoted_json_is_malformed(spark):
    df = spark.createDataFrame([(1, b"{'event_id':'e'}")], "msg_id long, value binary")  # made-up bad message
    assert decode_events(df, keep=["msg_id"]).first().event_id is None


def test_text_after_the_json_object_makes_a_message_invalid(spark):
    from moodwire.operators.events import decode_events

    # Made up for the test: messages with something after their object.
    bad = ['{"event_id":"e"} x', '{"event_id":"e"},{"event_id":"f"}', '{"event_id":"e"}]', '[{"event_id":"e"}]', "",
           '{"event_id":"e"},null] x', '{"event_id":"e"},{}]', '{"event_id":"e"},null', "null", "null,null"]
    rows = spark.createDataFrame([(m.encode(),) for m in [*bad, '{"event_id":"e"}', ' {"event_id":"e"}\n']], "value binary")
    assert [r["event_id"] for r in decode_events(rows).collect()] == [None] * len(bad) + ["e", "e"]


def test_event_times_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from moodwire.functions.timestamps import iso_utc, parse_event_time, utc_date, utc_hour

    texts = ["2026-03-08T06:59:01.5Z", "2026-03-08T07:30:00Z", "1969-12-31T23:59:59.000001Z", "2026-03-08T07:30:00Z\n"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = parse_event_time(F.col("t"))
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            iso_utc(at), utc_date(at).cast("string"), F.unix_seconds(utc_hour(at)) % 3600).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [("2026-03-08T06:59:01.500000+00:00", "2026-03-08", 0), ("2026-03-08T07:30:00.000000+00:00", "2026-03-08", 0),
                                        ("1969-12-31T23:59:59.000001+00:00", "1969-12-31", 0), (None, None, None)]
