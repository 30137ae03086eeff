"""Round trips through CSV and topic folders, failure isolation and stream restarts."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodwire import storage
from moodwire.model.stored import load_from_tables
from moodwire.operators.enrich import enrich_with_external_scorer
from moodwire.sinks import csv as csv_sink
from moodwire.sinks import store as store_sink
from moodwire.streaming import enrich as E
from moodwire.tables import read_table


def test_labeled_csv_round_trip(spark, scratch):
    rows = [("comma, here", "positive"), ('doubled "quote"', "negative"), ("back\\slash", "positive"),
            ("new\nline", "negative"), ("  padded  ", "positive"), ("é 漢字", "negative"), ("", "positive")]
    df = spark.createDataFrame(rows, "text string, label string")
    csv_sink.write_labeled_csv(df, scratch + "/csv")
    csv_sink.write_labeled_csv(df.limit(2), scratch + "/csv")  # a rerun replaces the visible content
    assert csv_sink.read_labeled_csv(spark, scratch + "/csv").count() == 2
    csv_sink.write_labeled_csv(df, scratch + "/csv")
    back = sorted(map(tuple, csv_sink.read_labeled_csv(spark, scratch + "/csv").collect()), key=repr)
    want = sorted([(None if t == "" else t, l) for t, l in rows], key=repr)
    assert back == want


def test_missing_inputs_fail(spark, scratch):
    from moodwire.sources.corpus import read_corpus_table

    with pytest.raises(Exception):
        read_corpus_table(spark, scratch + "/nothing-here").count()


def test_external_scorer_failures_stay_on_their_rows(spark):
    events = spark.createDataFrame([("e1", "c", "good"), ("e2", "c", "boom"), ("e3", "c", None)],
                                   "event_id string, customer_id string, text string")

    def open_scorer():
        def scorer(req: pd.DataFrame) -> pd.Series:
            if (req["text"] == "boom").any():  # made-up failure of the outside service
                raise RuntimeError("scorer failed")
            return pd.Series([0.9 if t == "good" else 0.2 for t in req["text"]])
        return scorer

    got = {r.event_id: (r.sentiment_label, r.confidence, r.model_version)
           for r in enrich_with_external_scorer(events, open_scorer, "ext-v1").collect()}
    assert got == {"e1": ("positive", 0.9, "ext-v1"), "e2": ("neutral", 0.0, "error"), "e3": ("negative", 0.8, "ext-v1")}


def _topic(spark, sf0001, root):
    msgs = read_table(spark, sf0001, "raw_messages")
    for p in range(3):
        msgs.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(root)
    return msgs.count()


class FailingTopic(E.EnrichBatch):
    def sinks(self, enriched, run, batch_id):
        for name, write in super().sinks(enriched, run, batch_id):
            if name == "topic" and batch_id == 1:
                def fail():
                    raise IOError("made-up topic outage")
                yield name, fail
            else:
                yield name, write


@pytest.mark.parametrize("policy", ["fail", "continue"])
def test_failing_sink_and_restart(spark, sf0001, scratch, policy):
    total = _topic(spark, sf0001, scratch + "/topic")
    model = load_from_tables(spark, sf0001)
    cp, st, tp, mt = scratch + "/cp", scratch + "/store", scratch + "/out", scratch + "/metrics"
    stream = E.raw_event_stream(spark, scratch + "/topic", starting_offsets="earliest", max_per_trigger=1)
    fn = FailingTopic(model, cp, st, tp, mt, on_error=policy)
    q = stream.writeStream.option("checkpointLocation", cp).trigger(availableNow=True).foreachBatch(fn).start()
    if policy == "fail":
        with pytest.raises(Exception):
            q.awaitTermination()
        assert E.read_enriched_topic(spark, tp).count() < total  # the failed batch stopped the run
        q2 = E.start_enrichment(spark, scratch + "/topic", model, cp, st, tp, mt, starting_offsets="earliest",
                                max_per_trigger=1, available_now=True)
        q2.awaitTermination()
        assert E.read_enriched_topic(spark, tp).count() == total
    else:
        q.awaitTermination()
        topic_rows = E.read_enriched_topic(spark, tp).count()
        assert topic_rows < total
    # The store got every batch exactly once, also the one replayed after the failure.
    assert store_sink.read_store(spark, st).count() == total
    m = E.read_metrics(spark, mt).collect()
    assert sum(r.rows for r in m if r.sink == "store") == total
    if policy == "continue":
        assert not any(r.sink == "topic" and r.batch_id == 1 for r in m)


def test_restart_adds_only_new_files_and_skips_empty_batches(spark, sf0001, scratch):
    model = load_from_tables(spark, sf0001)
    msgs = read_table(spark, sf0001, "raw_messages")
    topic, cp, st = scratch + "/topic", scratch + "/cp", scratch + "/store"
    msgs.where("partition = 0").coalesce(1).write.mode("append").parquet(topic)
    E.start_enrichment(spark, topic, model, cp, st, starting_offsets="earliest", available_now=True).awaitTermination()
    first = store_sink.read_store(spark, st).count()
    E.start_enrichment(spark, topic, model, cp, st, starting_offsets="earliest", available_now=True).awaitTermination()
    assert store_sink.read_store(spark, st).count() == first  # nothing new, nothing written
    msgs.where("partition <> 0").coalesce(1).write.mode("append").parquet(topic)
    E.start_enrichment(spark, topic, model, cp, st, starting_offsets="earliest", available_now=True).awaitTermination()
    assert store_sink.read_store(spark, st).count() == msgs.count()
    # The empty restart left no batch folder behind.
    assert len(storage.committed_batch_paths(spark, st)) == 2
    from moodwire.cli import main

    assert main(["compact-store", "--store", st]) == 0
    assert store_sink.read_store(spark, st).count() == msgs.count()


def test_versions_switch_only_on_commit(spark, scratch):
    root = scratch + "/table"
    storage.write_version(spark.range(3), root)
    newest = storage.write_version(spark.range(5), root)
    assert storage.read_current(spark, root).count() == 5
    # A newer folder without Spark's commit marker (a writer that died) is not visible.
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(root + "/v99999999999999999999-dead")
    assert not storage.is_committed(spark, root + "/v99999999999999999999-dead")
    assert storage.current_version(spark, root) == newest


def test_latest_offsets_skip_existing_files(spark, sf0001, scratch):
    import time

    from moodwire.sources.topic import read_topic_stream
    from moodwire.streaming.common import start
    from moodwire.streaming.stateful import WriteBatches

    msgs = read_table(spark, sf0001, "raw_messages")
    topic = scratch + "/topic"
    msgs.where("partition = 0").coalesce(1).write.mode("append").parquet(topic)
    time.sleep(1.5)
    stream = read_topic_stream(spark, topic, starting_offsets="latest").select("partition", "offset")
    time.sleep(1.5)
    msgs.where("partition = 1").coalesce(1).write.mode("append").parquet(topic)
    q = start(stream, scratch + "/cp", WriteBatches(scratch + "/out", scratch + "/cp"), available_now=True)
    q.awaitTermination()
    got = storage.read_batches(spark, scratch + "/out", "partition int, offset bigint, batch_id bigint")
    assert {r.partition for r in got.collect()} == {1}
    assert got.count() == msgs.where("partition = 1").count()


def test_json_lines_topic_round_trip(spark, sf0001, scratch):
    from moodwire.operators.events import RAW_EVENT_FIELDS, decode_events, encode_json
    from moodwire.plans.intake import review_events
    from moodwire.sinks.topic import publish, read_published
    from moodwire.sources.topic import read_topic_stream
    from moodwire.streaming.common import start
    from moodwire.streaming.stateful import WriteBatches

    events = review_events(read_table(spark, sf0001, "review_rows"), run_id="t").persist()
    publish(encode_json(events, RAW_EVENT_FIELDS), scratch + "/topic", fmt="text")
    back = decode_events(read_published(spark, scratch + "/topic", fmt="text"), keep=[])
    def key(r):
        return (r.event_id, r.text)

    assert sorted(map(key, back.collect())) == sorted(map(key, events.collect()))
    stream = decode_events(read_topic_stream(spark, scratch + "/topic/*", fmt="text", starting_offsets="earliest"), keep=[])
    start(stream, scratch + "/cp", WriteBatches(scratch + "/out", scratch + "/cp"), available_now=True).awaitTermination()
    schema = "event_id string, customer_id string, text string, channel string, timestamp_utc string, " \
             "metadata map<string,string>, batch_id bigint"
    assert storage.read_batches(spark, scratch + "/out", schema).count() == events.count()


def test_review_csv_without_row_id(spark, scratch):
    from moodwire.plans.intake import read_back_events, reviews_to_raw_topic
    from moodwire.sinks.csv import write_csv_version
    from moodwire.streaming.intake import start_reviews_to_raw_topic

    rows = spark.createDataFrame([("good", None, None), ("good", None, None), ("bad", "C7", "web")],  # made-up reviews
                                 "text string, customer_id string, channel string")
    path = write_csv_version(rows.coalesce(1), scratch + "/csv")
    assert reviews_to_raw_topic(spark, path, scratch + "/topic", review_format="csv") == 3
    ev = read_back_events(spark, scratch + "/topic").collect()
    assert len({e.event_id for e in ev}) == 3
    q = start_reviews_to_raw_topic(spark, scratch + "/csv/*", scratch + "/topic2", scratch + "/cp", available_now=True)
    q.awaitTermination()
    ev2 = read_back_events(spark, scratch + "/topic2").collect()
    assert len(ev2) == 3 and len({e.event_id for e in ev2}) == 3


def test_command_line_entry_points(spark, sf0001, scratch, capsys):
    import json

    from moodwire.cli import main

    assert main(["sample-csv", "--corpus", f"{sf0001}/corpus_lines.parquet", "--out", scratch + "/sample",
                 "--n", "25", "--seed", "3"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["rows"] == 25
    assert main(["score-requests", "--requests", f"{sf0001}/review_rows.parquet", "--models", sf0001,
                 "--out", scratch + "/answers", "--rejects", scratch + "/rejects"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    rows = read_table(spark, sf0001, "review_rows")
    assert out["answers"] == rows.where("text IS NOT NULL").count()
    assert storage.read_current(spark, scratch + "/rejects").count() == rows.where("text IS NULL").count()
    with pytest.raises(Exception):
        main(["sample-csv", "--corpus", scratch + "/missing", "--out", scratch + "/s2"])


def test_restart_with_latest_keeps_files_that_arrived_while_stopped(spark, sf0001, scratch):
    import time

    model = load_from_tables(spark, sf0001)
    msgs = read_table(spark, sf0001, "raw_messages")
    topic, cp, st = scratch + "/topic", scratch + "/cp", scratch + "/store"
    msgs.where("partition = 0").coalesce(1).write.mode("append").parquet(topic)  # before the first start
    time.sleep(1.2)
    E.start_enrichment(spark, topic, model, cp, st, starting_offsets="latest", available_now=True).awaitTermination()
    assert store_sink.read_store(spark, st).count() == 0
    time.sleep(1.2)
    msgs.where("partition = 1").coalesce(1).write.mode("append").parquet(topic)  # while stopped
    E.start_enrichment(spark, topic, model, cp, st, starting_offsets="latest", available_now=True).awaitTermination()
    assert store_sink.read_store(spark, st).count() == msgs.where("partition = 1").count()


def test_customer_totals_compaction(spark, sf0001, scratch):
    from moodwire.streaming import stateful as ST

    model = load_from_tables(spark, sf0001)
    msgs = read_table(spark, sf0001, "raw_messages")
    topic, cp, ups = scratch + "/topic", scratch + "/cp", scratch + "/updates"
    for p in range(3):
        msgs.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(topic)
    ST.start_customer_sentiment_totals(spark, topic, model, ups, cp, available_now=True,
                                       starting_offsets="earliest", max_per_trigger=1).awaitTermination()
    before = sorted(map(tuple, ST.customer_totals(spark, ups).collect()))
    assert ST.compact_customer_totals(spark, ups) is not None
    assert sorted(map(tuple, ST.customer_totals(spark, ups).collect())) == before
    # One more batch after the snapshot is folded on top of it.
    msgs.where("partition = 0").coalesce(1).write.mode("append").parquet(topic)
    ST.start_customer_sentiment_totals(spark, topic, model, ups, cp, available_now=True,
                                       starting_offsets="earliest", max_per_trigger=1).awaitTermination()
    after = {r.customer_id: r.total for r in ST.customer_totals(spark, ups).collect()}
    extra = {r.customer_id: r["count"] for r in enrich_totals(spark, sf0001, msgs.where("partition = 0")).collect()}
    base = {r[0]: r[4] for r in before}
    for c, n in after.items():
        assert n == base.get(c, 0) + extra.get(c, 0)


def enrich_totals(spark, sf0001, msgs):
    from moodwire.operators.events import decode_events

    d = decode_events(msgs, keep=[]).where(F.col("customer_id").isNotNull())
    return d.groupBy("customer_id").count()


def test_external_scorer_timeout_marks_only_slow_rows(spark):
    import time

    events = spark.createDataFrame([("e1", "c", "fine"), ("e2", "c", "slow")],
                                   "event_id string, customer_id string, text string").coalesce(1)

    def open_scorer():
        def scorer(req: pd.DataFrame) -> pd.Series:
            if (req["text"] == "slow").any():  # a made-up service that hangs on one request
                time.sleep(3)
            return pd.Series([0.9] * len(req))
        return scorer

    got = {r.event_id: r.model_version
           for r in enrich_with_external_scorer(events, open_scorer, "ext-v1", timeout_s=1.0).collect()}
    assert got == {"e1": "ext-v1", "e2": "error"}


def test_refused_and_hanging_rows_cost_only_themselves():
    import time

    from moodwire.operators.enrich import RequestScoring

    calls = []

    def scorer(req: pd.DataFrame) -> pd.Series:  # a made-up service
        calls.append(len(req))
        if req["customer_id"].isna().any():
            raise ValueError("no customer")
        if (req["text"] == "hang").any():
            time.sleep(0.4)
        return pd.Series([0.9] * len(req))

    def failed(refused: set, hanging: set, n: int = 40) -> set:
        calls.clear()
        rows = pd.DataFrame({"text": ["hang" if i in hanging else "t" for i in range(n)], "customer_id": [None if i in refused else "c" for i in range(n)]})
        scoring = RequestScoring(scorer, 0.05, 3)
        found = scoring.score(rows)
        scoring.close()
        return {i for i, p in enumerate(found) if p != p}

    assert failed(set(range(10, 16)), set()) == set(range(10, 16))  # more refusals in a row than unreached calls that end a batch
    assert failed({7}, set()) == {7} and len(calls) < 14
    assert failed({3}, {0, 11, 25, 39}) == {0, 3, 11, 25, 39}
    assert failed(set(), set(), 0) == set() and not calls


def test_kafka_paths_build_the_connector_options(spark):
    from moodwire.sources import topic as T

    opts = T._kafka_options("broker:9092", "reviews_raw", {"kafka.security.protocol": "SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "reviews_raw",
                    "kafka.security.protocol": "SSL"}
    # Without the connector on the classpath the source is reported missing, not silently replaced.
    with pytest.raises(Exception, match="(?i)kafka"):
        T.read_topic_stream(spark, "broker:9092", fmt="kafka", starting_offsets="earliest")


def _land(spark, folder: str, rows: list[tuple], columns: str) -> None:
    """One made-up review CSV with its own header."""
    from moodwire.sources.reviews import CSV_OPTIONS

    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(folder)


def test_reviews_are_read_by_each_files_header(spark, scratch):
    from moodwire.plans.intake import read_back_events
    from moodwire.sources.reviews import read_review_csv
    from moodwire.streaming.intake import start_reviews_to_raw_topic

    landing = scratch + "/landing"
    _land(spark, landing, [(1, "good, really", "C1", "web")], "row_id long, text string, customer_id string, channel string")
    _land(spark, landing, [("app", "C2", "4", "bad\nthing")], "channel string, customer_id string, rating string, text string")
    want = {("good, really", "C1", "web"), ("bad\nthing", "C2", "app")}
    assert {tuple(r)[1:] for r in read_review_csv(spark, landing).collect()} == want

    def run():
        start_reviews_to_raw_topic(spark, landing, scratch + "/topic", scratch + "/cp", available_now=True).awaitTermination()
        return {(e.text, e.customer_id, e.channel) for e in read_back_events(spark, scratch + "/topic").collect()}

    assert len(run()) == 2
    _land(spark, landing, [("C3", "fine")], "customer_id string, text string")
    got = run()
    assert {(t, c) for t, c, _ in got} == {("good, really", "C1"), ("bad\nthing", "C2"), ("fine", "C3")} and want <= got


def test_failed_first_batch_then_restart_reads_only_new_messages(spark, sf0001, scratch):
    import time

    from moodwire.streaming.common import starting_offsets_for

    msgs = read_table(spark, sf0001, "raw_messages")
    topic, cp, st = scratch + "/topic", scratch + "/cp", scratch + "/store"
    msgs.where("partition = 0").coalesce(1).write.mode("append").parquet(topic)
    time.sleep(1.2)

    def down(events):
        raise IOError("made-up outage")

    def start(scorer):
        return E.start_enrichment(spark, topic, scorer, cp, st, starting_offsets="latest", available_now=True)

    starting_offsets_for(spark, cp, "latest")  # as the first start does, before messages arrive
    time.sleep(1.2)
    msgs.where("partition = 1").coalesce(1).write.mode("append").parquet(topic)
    with pytest.raises(Exception):
        start(down).awaitTermination()
    start(load_from_tables(spark, sf0001)).awaitTermination()
    assert store_sink.read_store(spark, st).count() == msgs.where("partition = 1").count()


@pytest.mark.parametrize("kind", ["trained", "outside"])
def test_stream_takes_any_scorer(spark, sf0001, scratch, kind):
    from functools import partial

    from moodwire.model.train import train_sentiment_model

    if kind == "trained":
        rows = spark.createDataFrame([(i, *r) for i, r in enumerate([("good great", "positive"), ("bad awful", "negative")] * 20)],
                                     "line_id long, text string, label string")
        scorer, _ = train_sentiment_model(rows, version="v")
    else:
        def open_scorer():
            def down(req: pd.DataFrame) -> pd.Series:
                if len(req) > 1 or len(req["text"].iloc[0]) % 2:  # a made-up service that fails often
                    raise RuntimeError("scorer failed")
                return pd.Series([0.9])
            return down
        scorer = partial(enrich_with_external_scorer, open_scorer=open_scorer, version="v", give_up_after=50)
    msgs, topic, st = read_table(spark, sf0001, "raw_messages"), scratch + "/topic", scratch + "/store"
    for part in ("partition = 0", "partition <> 0"):  # the second after a restart
        msgs.where(part).coalesce(1).write.mode("append").parquet(topic)
        E.start_enrichment(spark, topic, scorer, scratch + "/cp", st, starting_offsets="earliest",
                           available_now=True).awaitTermination()
    versions = {r.model_version: r["count"] for r in store_sink.read_store(spark, st).groupBy("model_version").count().collect()}
    assert sum(versions.values()) == msgs.count()
    assert set(versions) == ({"v"} if kind == "trained" else {"v", "error"})


def test_scorer_that_is_down_is_called_a_few_times_only(spark, scratch):
    import os

    calls = scratch + "-calls"
    os.makedirs(calls)
    events = spark.range(200).selectExpr("cast(id as string) event_id", "'c' customer_id", "'t' text").coalesce(1)

    def open_scorer():
        def down(req: pd.DataFrame) -> pd.Series:  # a made-up outage
            open(f"{calls}/{len(os.listdir(calls))}", "w").close()
            raise ConnectionError("down")
        return down

    assert {r.model_version for r in enrich_with_external_scorer(events, open_scorer, "v").collect()} == {"error"}
    assert len(os.listdir(calls)) == 6


def test_command_line_republishes_to_kafka(spark, sf0001, scratch, monkeypatch):
    from moodwire.cli import main

    started = []

    class Query:
        id = "q"

        def awaitTermination(self):
            pass

    monkeypatch.setattr(E, "raw_event_stream", lambda *a, **k: None)
    monkeypatch.setattr(E, "start", lambda stream, checkpoint, fn, *a, **k: started.append(fn) or Query())
    main(["stream-enrich", "--topic", "broker:9092", "--format", "kafka", "--models", sf0001, "--store", scratch + "/store",
          "--enriched-topic", "broker:9092", "--enriched-topic-name", "scored", "--checkpoint", scratch + "/cp"])
    assert (started[0].topic_fmt, started[0].topic, started[0].topic_location) == ("kafka", "scored", "broker:9092")
    events = spark.createDataFrame([("e", "c", "good", "web", "t", {"source": "s"})],
                                   "event_id string, customer_id string, text string, channel string, "
                                   "timestamp_utc string, metadata map<string,string>")
    with pytest.raises(E.SinkFailed) as failed:  # the connector is not on the classpath
        started[0](events, 0)
    assert "kafka" in str(failed.value.__cause__).lower()


def test_text_corpus_and_csv_hop(spark, scratch):
    from moodwire.plans.intake import corpus_to_raw_topic, corpus_to_sample_csv, read_back_events

    lines = ["__label__2 good: fine", "__label__1 bad: poor", "__label__1 bad: poor", "no label"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(scratch + "/corpus")
    _, rows = corpus_to_sample_csv(spark, scratch + "/corpus", scratch + "/sample", corpus_format="text")
    assert rows == 3

    def events(topic, csv_root=None):
        corpus_to_raw_topic(spark, scratch + "/corpus", topic, csv_root=csv_root, corpus_format="text")
        return sorted((e.text, e.customer_id, e.channel) for e in read_back_events(spark, topic).collect())

    assert events(scratch + "/direct") == events(scratch + "/hop", scratch + "/hop-csv")


def test_compaction_keeps_content_and_a_compacted_batch_can_be_replaced(spark, scratch):
    def write(batch, rows, run="r"):
        storage.write_batch(spark.createDataFrame([(batch, i) for i in range(rows)], "b long, i long"), scratch, run, batch)

    def counts():
        return {r.b: r["count"] for r in storage.read_batches(spark, scratch, "b long, i long").groupBy("b").count().collect()}

    for batch in range(6):
        write(batch, batch + 1)
    write(9, 2, run="other")
    before = counts()
    storage.compact_batches(spark, scratch, "b long, i long")
    assert counts() == before
    assert len(storage.read_batches(spark, scratch, "b long, i long").inputFiles()) == 2  # one per run
    write(2, 10)
    write(6, 4)
    assert counts() == {**before, 2: 10, 6: 4}
    storage.compact_batches(spark, scratch, "b long, i long")
    storage.compact_batches(spark, scratch, "b long, i long")
    assert counts() == {**before, 2: 10, 6: 4}


def test_stored_batches_do_not_depend_on_a_clock(spark, scratch, monkeypatch):
    import time

    def write(batch, value):
        storage.write_batch(spark.createDataFrame([(value,)], "v long"), scratch, "r", batch)

    def values():
        return sorted(r.v for r in storage.read_batches(spark, scratch, "v long").collect())

    for batch in range(3):
        write(batch, batch)
    storage.compact_batches(spark, scratch, "v long")
    monkeypatch.setattr(time, "time_ns", lambda: 1)  # a restart on a host whose clock is far behind
    monkeypatch.setattr(time, "time", lambda: 1e-9)
    write(3, 3)
    write(1, 10)
    assert values() == [0, 2, 3, 10]


def test_compaction_merges_by_levels(spark, scratch, monkeypatch):
    import os

    monkeypatch.setattr(storage, "MERGE_AT", 3)
    expected = {}

    def write(batch, value):
        storage.write_batch(spark.createDataFrame([(batch, value)], "b long, v long"), scratch, "r", batch)
        expected[batch] = value

    levels = []
    for turn in range(10):
        for batch in (3 * turn, 3 * turn + 1, turn):  # the last one is written again
            write(batch, turn)
        storage.compact_batches(spark, scratch, "b long, v long")
        assert {r.b: r.v for r in storage.read_batches(spark, scratch, "b long, v long").collect()} == expected
        folders = [n for n in os.listdir(scratch + "/run=r") if n.startswith("merged") and not n.endswith((".list", ".crc"))]
        levels.append(max(int(n[6]) for n in folders))
    assert levels == [1, 1, 2, 2, 2, 2, 2, 2, 3, 3]
    (live, _) = storage._contents(spark, scratch + "/run=r")
    assert len(live) <= 4


def test_windowed_counts_drop_an_event_that_comes_too_late(spark, sf0001, scratch):
    import json

    from moodwire.streaming.stateful import start_windowed_sentiment

    def arrive(*hours):  # made-up reviews, one file
        rows = [(json.dumps({"event_id": f"e{h}", "customer_id": "c", "text": "t", "channel": "web", "metadata": {"source": "s"},
                             "timestamp_utc": f"2026-05-01T{h}:00+00:00"}).encode(),) for h in hours]
        spark.createDataFrame(rows, "value binary").coalesce(1).write.mode("append").parquet(scratch + "/topic")

    def run():
        start_windowed_sentiment(spark, scratch + "/topic", load_from_tables(spark, sf0001), scratch + "/out", scratch + "/cp",
                                 available_now=True, starting_offsets="earliest").awaitTermination()

    arrive("10:05", "20:00")
    run()
    arrive("10:10", "19:00", "23:30")  # the first is over two hours behind the latest event
    run()
    rows = storage.read_batches(spark, scratch + "/out", "window_start timestamp, events bigint").collect()
    assert {r.window_start.hour: r.events for r in rows} == {10: 1, 19: 1, 20: 1}


def test_a_complete_result_is_computed_in_parallel(spark, scratch):
    from pyspark import TaskContext

    from moodwire.streaming.stateful import ReplaceResult

    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    ReplaceResult(scratch)(spark.range(0, 8, 1, 4).select(task("id").alias("task")), 0)
    result = storage.read_current(spark, scratch)
    assert {r["task"] for r in result.collect()} == {0, 1, 2, 3}
    assert len(result.inputFiles()) == 1


def test_a_micro_batch_of_one_file_is_dealt_over_the_cores(spark, scratch):
    from moodwire.plans.streams import run_to_end
    from moodwire.streaming.common import start
    from moodwire.streaming.enrich import raw_event_stream
    from moodwire.streaming.stateful import WriteBatches

    messages = spark.range(400).selectExpr("encode(concat('{\"event_id\": \"', id, '\"}'), 'utf-8') as value")
    messages.coalesce(1).write.parquet(scratch + "/topic")
    events = raw_event_stream(spark, scratch + "/topic", starting_offsets="earliest", max_per_trigger=1).select("event_id")
    run_to_end(start(events, scratch + "/checkpoint", WriteBatches(scratch + "/out", scratch + "/checkpoint"), available_now=True))
    found = storage.read_batches(spark, scratch + "/out", "event_id string, batch_id bigint")
    assert sorted(int(r["event_id"]) for r in found.collect()) == list(range(400))
    assert len(found.inputFiles()) > 1


def test_a_micro_batch_reads_its_messages_once(spark, sf001, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    events = spark.range(1_000).selectExpr("string(id) AS event_id", "'c' AS customer_id", "'good' AS text", "'web' AS channel",
                                           "'' AS timestamp_utc", "map('source', 'test') AS metadata")  # made up
    batch = events.mapInArrow(counted, events.schema).repartition(4)
    enrich = E.EnrichBatch(load_from_tables(spark, sf001), scratch + "/checkpoint", scratch + "/store", scratch + "/topic")
    enrich(batch, 0)
    assert read.value == 1_000 and store_sink.read_store(spark, scratch + "/store").count() == 1_000
    enrich(batch.limit(0), 1)
    assert len(storage.committed_batch_paths(spark, scratch + "/store")) == 1
