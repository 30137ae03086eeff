"""Training, persistence and the stored-model rule on made-up corpora."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodwire.model import train as T
from moodwire.plans.training import cross_validate_regularization

GOOD = ["great", "excellent", "love", "perfect", "amazing", "sturdy"]
BAD = ["broken", "awful", "refund", "terrible", "useless", "flimsy"]
FILLER = ["the", "box", "arrived", "with", "cable", "and", "strap"]


def corpus(spark, n=1500):
    """Made-up separable corpus: filler words plus words from one of two disjoint lists."""
    def word(lst, k):
        return F.element_at(F.array(*[F.lit(w) for w in lst]), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(lst))) + 1).cast("int"))

    pos = F.pmod(F.col("id"), F.lit(2)) == 0
    text = F.concat_ws(" ", word(FILLER, 1), word(FILLER, 2),
                       F.when(pos, word(GOOD, 3)).otherwise(word(BAD, 3)), word(FILLER, 4))
    return (spark.range(n).select(F.col("id").alias("line_id"), text.alias("text"),
                                  F.when(pos, "positive").otherwise("negative").alias("label")))


def test_learns_separable_corpus_and_round_trips(spark, scratch):
    model, m = T.train_sentiment_model(corpus(spark), version="test-v1")
    assert m["train_rows"] + m["holdout_rows"] == 1500
    assert m["holdout_accuracy"] > 0.97 and m["holdout_auc"] > 0.99
    model.save(scratch + "/m")
    loaded = T.SentimentModel.load(spark.newSession(), scratch + "/m")
    rows = spark.createDataFrame([(1, "great box"), (2, None), (3, ""), (4, "awful strap")], "row_id long, text string")
    a = {r.row_id: (r.p_pos, r.sentiment_label) for r in model.score(rows).collect()}
    b = {r.row_id: (r.p_pos, r.sentiment_label, r.model_version) for r in loaded.score(rows).collect()}
    assert all(abs(a[k][0] - b[k][0]) <= 1e-12 * max(1.0, abs(a[k][0])) and a[k][1] == b[k][1] for k in a)
    assert {v[2] for v in b.values()} == {"test-v1"}
    assert a[1][1] == "positive" and a[4][1] == "negative"
    with pytest.raises(Exception):
        T.SentimentModel.load(spark, scratch + "/missing")


def test_margin_classifier_probability_is_logistic(spark):
    _, scored = T.train_margin_classifier(corpus(spark, 600))
    for r in scored.select("margin", "p_pos").collect():
        assert abs(r.p_pos - 1 / (1 + pow(2.718281828459045, -r.margin))) <= 1e-9


def test_fit_hash_weights_separates(spark):
    w = T.fit_hash_weights(corpus(spark, 600), 1024)
    assert w.where(F.col("bucket").isNull()).count() == 1
    assert w.where(F.col("bucket").isNotNull()).count() <= len(GOOD + BAD + FILLER)


def test_cross_validation_picks_one(spark):
    rows = cross_validate_regularization(corpus(spark, 400), grid=[0.01, 0.1], folds=3)
    assert [r[3] for r in rows].count(True) == 1 and all(r[1] == 3 for r in rows)


def test_cross_validation_fits_only_features_that_vary(spark, monkeypatch):
    sizes, make = set(), T.LogisticRegression

    def watched(**settings):
        lr = make(**settings)
        fit = lr.fit
        lr.fit = lambda rows: sizes.add(rows.first()["features"].size) or fit(rows)
        return lr

    monkeypatch.setattr(T, "LogisticRegression", watched)
    rows = corpus(spark, 400).withColumn("text", F.concat(F.lit("always "), "text"))
    assert cross_validate_regularization(rows, grid=[0.01], folds=2)[0][2] > 0.97
    assert sizes == {len(GOOD + BAD + FILLER)}
    assert cross_validate_regularization(rows.withColumn("text", F.lit("always")), grid=[0.01], folds=2)[0][2] < 0.6
