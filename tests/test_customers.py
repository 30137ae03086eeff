"""Customer histories and churn risk against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from moodwire.operators import churn
from moodwire.operators.history import customer_history

START = datetime(2026, 5, 1)


def made_up_events(n: int) -> list[tuple]:
    """Half of the events come from one customer; many share an instant or lie exactly ``hours`` apart."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        at = START + timedelta(hours=rng.randrange(60), minutes=rng.choice([0, 0, 0, 30, 59]), microseconds=rng.choice([0, 0, 1]))
        customer = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "", None])
        label = rng.choice(["positive", "neutral", "negative"])
        rows.append((str(i), customer, at, label, {"positive": 1, "neutral": 0, "negative": -1}[label]))
    return rows


def test_history_equals_a_plain_search(spark):
    rows = made_up_events(400)
    events = spark.createDataFrame(rows, "event_id string, customer_id string, event_time timestamp, sentiment_label string, sentiment_score int")
    for hours in (1, 5, 24):
        found = {r["event_id"]: r for r in customer_history(events, hours).collect()}
        assert len(found) == len(rows)
        for i, customer, at, _, _ in rows:
            before = [r for r in rows if r[1] == customer and at - timedelta(hours=hours) <= r[2] < at]
            r = found[i]
            assert (r["prior_reviews"], r["prior_negative"]) == (len(before), sum(b[3] == "negative" for b in before)), (i, hours)
            assert r["prior_mean_score"] == (sum(b[4] for b in before) / len(before) if before else None)
            assert r["previous_event_time"] == max((b[2] for b in before), default=None)
    assert customer_history(events.limit(0)).count() == 0


def test_churn_risk_of_heavy_and_light_customers(spark, monkeypatch):
    monkeypatch.setattr(churn, "HEAVY", 4)
    rows = made_up_events(300)
    events = spark.createDataFrame(rows, "event_id string, customer_id string, event_time timestamp, sentiment_label string, sentiment_score int") \
        .withColumn("text", F.lit("t"))
    of: dict = defaultdict(list)
    for r in rows:
        of[r[1]].append(r[3] == "negative")
    found = churn.churn_risk(events).collect()
    assert len(found) == len(rows)
    for r in found:
        own = of[r["customer_id"]] if r["customer_id"] is not None else []
        weight = {"negative": 1.0, "neutral": 0.5, "positive": 0.0}[r["sentiment_label"]]
        assert abs(r["churn_risk_score"] - (0.7 * (sum(own) + 1) / (len(own) + 3) + 0.3 * weight)) < 1e-12


def test_a_heavy_customers_events_are_not_gathered(spark, monkeypatch):
    """With half of all rows on one customer, the partitions after the join stay even."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.range(40_000).select(
            F.col("id").cast("string").alias("event_id"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 5_000)).alias("customer_id"),
            F.lit("t").alias("text"), F.lit("neutral").alias("sentiment_label"))
        sizes = [r["count"] for r in churn.churn_risk(events).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(sizes) == 40_000 and max(sizes) < 2 * 40_000 / 8
