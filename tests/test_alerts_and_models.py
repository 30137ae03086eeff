"""Alerts, complaint words, churn prediction and recalibration against plain Python. All events are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodwire.model.calibrate import recalibrate
from moodwire.model.churn import customers_at, fit_churn, predict_churn
from moodwire.model.stored import StoredModel, load_from_tables, save_stored_model, score
from moodwire.operators.complaints import rising_words
from moodwire.plans.streams import run_to_end
from moodwire.streaming import alerts as A

MONDAY = datetime(2026, 6, 22, tzinfo=timezone.utc)
# "awful" is the only word with a weight.
WEIGHTS = [0] * 64


def model_of(spark, weight: int = -60) -> StoredModel:
    from moodwire.functions.text import token_bucket

    weights = list(WEIGHTS)
    weights[spark.range(1).select(token_bucket(F.lit("awful"), 64)).first()[0]] = weight
    return StoredModel("made-up-v1", 64, 0.1, 20.0, 0.65, 0.35, json.dumps(weights))


def test_reviews_needed_for_an_alert_equal_a_search_of_all_triples():
    rng = random.Random(3)
    found = set()
    for _ in range(600):
        reviews = [(rng.randrange(60), rng.choice("abcde")) for _ in range(rng.randrange(12))]
        kept: list = []
        alerted = False
        for i in range(0, len(reviews), 3):  # in small batches, as a stream delivers them
            if not alerted:
                alerted, kept = A.needed([*kept, *reviews[i:i + 3]], 3, 7)
        want = any(len({e for _, e in three}) == 3 and max(three)[0] - min(three)[0] <= 7 for three in combinations(reviews, 3))
        assert alerted == want, reviews
        if alerted:
            assert len({e for _, e in kept}) == 3 and max(kept)[0] - min(kept)[0] <= 7 and set(kept) <= set(reviews)
        found.add(want)
    assert found == {True, False}


def test_each_unhappy_customer_is_alerted_once_over_restarts(spark, scratch):
    def message(event: str, customer: str, hours: float, text: str = "awful") -> tuple[bytes]:
        at = (MONDAY + timedelta(hours=hours)).isoformat()
        return (json.dumps({"event_id": event, "customer_id": customer, "text": text, "channel": "app", "timestamp_utc": at}).encode(),)

    batches = [
        [message("1", "late", 168), message("2", "late", 90), message("3", "far", 0), message("4", "far", 1), message("5", "same", 0),
         message("5", "same", 1), message("6", "same", 2), message("7", "", 0), message("8", "", 0), message("9", "", 0)],
        [message("10", "late", 0), message("11", "far", 168.01), message("5", "same", 3), message("12", "glad", 0, "fine"), (b"{",), (None,)],
        [message("13", "late", 1), message("14", "late", 2), message("15", "late", 3), message("16", "", 5)],
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, "value binary").coalesce(1).write.mode("append").parquet(scratch + "/topic")
        run_to_end(A.start_unhappy_customer_alerts(spark, scratch + "/topic", model_of(spark), scratch + "/alerts", scratch + "/checkpoint",
                                                   starting_offsets="earliest", available_now=True))
        seen.append({r.customer_id: sorted(r.event_ids) for r in A.read_alerts(spark, scratch + "/alerts").collect()})
    assert seen[0] == {"": ["7", "8", "9"]}
    assert seen[1] == seen[2] == {"": ["7", "8", "9"], "late": ["1", "10", "2"]}
    assert A.read_alerts(spark, scratch + "/alerts").count() == 2


def test_rising_words_equal_a_plain_count(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, "", "Zip zip broke", "strap broke", "all late", "late strap"]), MONDAY + timedelta(days=rng.choice([-22, -21, -9, -1, 0, 3, 6.99, 7])))
            for _ in range(300)]
    got = {r.word: (r.recent, r.earlier, r.z) for r in rising_words(spark.createDataFrame(rows, "text string, event_time timestamp"), MONDAY).collect()}
    new = [set((t or "").lower().split()) for t, at in rows if MONDAY <= at < MONDAY + timedelta(days=7)]
    old = [set((t or "").lower().split()) for t, at in rows if MONDAY - timedelta(days=21) <= at < MONDAY]
    assert set(got) == {"zip", "broke", "strap", "all", "late"}
    n, m = len(new), len(old)
    for word, (recent, earlier, z) in got.items():
        r, e = sum(word in t for t in new), sum(word in t for t in old)
        assert (recent, earlier) == (r, e)
        assert z == pytest.approx((r * m - e * n) / math.sqrt(n * m * (r + e) * (n + m - r - e) / (n + m)))
    only_new = spark.createDataFrame([("zip", MONDAY)], "text string, event_time timestamp")
    assert [tuple(r) for r in rising_words(only_new, MONDAY).collect()] == [("zip", 1, 0, None)]
    assert rising_words(only_new.limit(0), MONDAY).count() == 0


def test_churn_model_learns_from_the_past_only(spark, scratch):
    rng = random.Random(4)
    rows = []
    for c in range(120):  # odd customers stop writing after a while, even ones write every other day
        last = rng.randrange(10, 40) if c % 2 else 50
        rows += [(f"c{c}", MONDAY + timedelta(days=day - 43), rng.choice(["negative", "positive"])) for day in range(rng.randrange(2), last, 2)]
    events = spark.createDataFrame(rows, "customer_id string, event_time timestamp, sentiment_label string")
    week = timedelta(days=7)

    def predicted(events, path):
        customers = customers_at(events, MONDAY, week)
        fit_churn(customers).save(path)
        return {r.customer_id: r for r in predict_churn(customers, PipelineModel.load(path)).collect()}

    all_known, past_only = predicted(events, scratch + "/a"), predicted(events.where(F.col("event_time") < F.lit(MONDAY)), scratch + "/b")
    assert len(all_known) == 120
    for c, r in all_known.items():
        own = [at for who, at, _ in rows if who == c]
        assert r.prior_reviews == sum(at < MONDAY for at in own)
        assert r.churned == (not any(MONDAY <= at < MONDAY + week for at in own))
        assert r.churn_risk_score == pytest.approx(past_only[c].churn_risk_score, abs=1e-9)
    gone, here = ([r.churn_risk_score for r in all_known.values() if r.churned is x] for x in (True, False))
    assert sum(g > h for g in gone for h in here) > 0.9 * len(gone) * len(here)
    with pytest.raises(ValueError):
        fit_churn(customers_at(events.limit(0), MONDAY, week))


def test_recalibrated_model_has_the_least_loss_and_scores_by_the_corrected_curve(spark, scratch):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        text = rng.choice(["awful", "awful thing", "fine", "", "awful awful day out"])
        rows.append((text, "negative" if rng.random() < (0.8 if "awful" in text else 0.3) else "positive"))
    corpus, old = spark.createDataFrame(rows, "text string, label string"), model_of(spark)
    done = recalibrate(old, corpus)
    margins = {r.text: math.log(r.p_pos / (1 - r.p_pos)) for r in score(corpus.dropDuplicates(["text"]), old).collect()}
    p = sum(label == "positive" for _, label in rows)

    def loss(slope: float, shift: float, soft: bool = True) -> float:
        total = 0.0
        for text, label in rows:
            q = 1 / (1 + math.exp(-(slope * margins[text] + shift)))
            t = ((p + 1) / (p + 2) if label == "positive" else 1 / (len(rows) - p + 2)) if soft else float(label == "positive")
            total -= t * math.log(q) + (1 - t) * math.log(1 - q)
        return total / len(rows)

    best = loss(done.slope, done.shift)
    assert all(best <= loss(done.slope + a, done.shift + b) for a in (-1e-3, 0, 1e-3) for b in (-1e-3, 0, 1e-3))
    assert done.lines == 400 and done.loss_after < done.loss_before
    assert (done.loss_before, done.loss_after) == (pytest.approx(loss(1, 0, False)), pytest.approx(loss(done.slope, done.shift, False)))

    save_stored_model(spark, old, scratch)
    save_stored_model(spark, done.model, scratch)
    assert load_from_tables(spark, scratch, old.version).intercept == old.intercept
    for r in score(corpus.dropDuplicates(["text"]), load_from_tables(spark, scratch, done.model.version)).collect():
        assert r.p_pos == pytest.approx(1 / (1 + math.exp(-(done.slope * margins[r.text] + done.shift))))
    with pytest.raises(ValueError):
        save_stored_model(spark, old, scratch)
    with pytest.raises(ValueError):
        recalibrate(old, corpus.limit(0))
