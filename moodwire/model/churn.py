"""Predicting which customers will write no more.

The model learns from the past alone. It looks at what customers had written one horizon before the cutoff and at
who wrote again up to the cutoff, then applies what it learned to what they have written by the cutoff. One
aggregate per customer, combined before the shuffle, gives both views.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.operators.churn import LOW_BELOW, MEDIUM_BELOW

FEATURES = ("log_reviews", "log_last_week", "log_last_month", "days_since_last", "days_since_first", "negative_share")
DAY = 86_400.0


def _known_at(moment: datetime, horizon: timedelta) -> Column:
    """What a customer's events before ``moment`` tell, and whether none follows within ``horizon``."""
    at, now = F.unix_micros("event_time") / F.lit(1e6), moment.timestamp()
    past = at < now

    def log_count(days: float | None = None) -> Column:
        return F.log1p(F.count_if(past if days is None else past & (at >= now - days * DAY)).cast("double"))

    return F.struct(
        F.count_if(past).alias("reviews"),
        (F.count_if((at >= now) & (at < now + horizon.total_seconds())) == 0).alias("churned"),
        log_count().alias("log_reviews"), log_count(7).alias("log_last_week"), log_count(28).alias("log_last_month"),
        ((F.lit(now) - F.max(F.when(past, at))) / DAY).alias("days_since_last"),
        ((F.lit(now) - F.min(F.when(past, at))) / DAY).alias("days_since_first"),
        F.avg(F.when(past, (F.col("sentiment_label") == "negative").cast("double"))).alias("negative_share"))


def customers_at(events: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Per customer, ``before`` (one horizon before the cutoff) and ``now`` (at the cutoff). Needs customer_id,
    event_time and sentiment_label; ``cutoff`` names its time zone."""
    return events.groupBy("customer_id").agg(_known_at(cutoff - horizon, horizon).alias("before"), _known_at(cutoff, horizon).alias("now"))


def fit_churn(customers: DataFrame) -> PipelineModel:
    """Learn from customers who had written one horizon before the cutoff. None of them is an error."""
    rows = customers.select("before.*").where(F.col("reviews") > 0).withColumn("label", F.col("churned").cast("double"))
    if rows.isEmpty():
        raise ValueError("no customer has written early enough to learn from")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(regParam=0.01)]).fit(rows)


def predict_churn(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """customer_id, prior_reviews, churned, churn_risk_score and churn_risk_label of all who had written by the cutoff."""
    rows = customers.select("customer_id", "now.*").where(F.col("reviews") > 0)
    score = vector_to_array("probability")[1]
    label = F.when(score < LOW_BELOW, "low").when(score < MEDIUM_BELOW, "medium").otherwise("high")
    return model.transform(rows).select("customer_id", F.col("reviews").alias("prior_reviews"), "churned",
                                        score.alias("churn_risk_score"), label.alias("churn_risk_label"))
