"""Jobs about customers: their histories, who is about to leave, and what they newly complain about."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.model.churn import customers_at, fit_churn, predict_churn
from moodwire.model.stored import DEFAULT_VERSION
from moodwire.operators.complaints import rising_words
from moodwire.operators.enrich import enrich_events
from moodwire.operators.history import customer_history
from moodwire.operators.validate import validate_raw_events
from moodwire.plans.common import stored_model
from moodwire.plans.topic import dedupe_raw_events_job
from moodwire.session import new_run_dir

LATEST_WEEK = datetime(2026, 6, 22, tzinfo=timezone.utc)


def labelled_first_deliveries(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """The first delivery of every event id, if it is valid, with its event time and sentiment."""
    valid = validate_raw_events(dedupe_raw_events_job(spark, folder)).where(F.col("is_valid"))
    return enrich_events(valid, stored_model(spark, folder, version))


def customer_history_features_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Each event with its customer's reviews, negative reviews, mean score and latest event of the seven days before."""
    return customer_history(labelled_first_deliveries(spark, folder, version)).select(
        "event_id", "customer_id", "event_time", "prior_reviews", "prior_negative", "prior_mean_score", "previous_event_time")


def rising_complaint_words_job(spark: SparkSession, folder: str, week_start: datetime = LATEST_WEEK, version: str = DEFAULT_VERSION) -> DataFrame:
    """Words of negative reviews, in the week from ``week_start`` against the three weeks before."""
    events = labelled_first_deliveries(spark, folder, version)
    return rising_words(events.where(F.col("sentiment_label") == "negative"), week_start)


def predict_customer_churn_job(spark: SparkSession, folder: str, cutoff: datetime = LATEST_WEEK,
                               horizon: timedelta = timedelta(days=7), version: str = DEFAULT_VERSION) -> DataFrame:
    """Every customer's risk of writing nothing within ``horizon`` of the cutoff, by a model trained on what came before it.

    The customers' aggregates are written once, as training and scoring both read them. The model is saved, and the saved one scores.
    """
    run = new_run_dir(spark, "churn")
    customers_at(labelled_first_deliveries(spark, folder, version), cutoff, horizon).write.parquet(f"{run}/customers")
    customers = spark.read.parquet(f"{run}/customers")
    churn_version = f"churn-lr-{cutoff:%Y%m%d}"
    fit_churn(customers).save(f"{run}/{churn_version}")
    return predict_churn(customers, PipelineModel.load(f"{run}/{churn_version}")).withColumn("model_version", F.lit(f"{version}|{churn_version}"))
