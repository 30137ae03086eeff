"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodwire.operators import corpus as C
from moodwire.plans import reports, store, topic
from moodwire.plans.common import stored_model
from moodwire.model.stored import score


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_adds_no_exchange(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    p = plan(score(docs, stored_model(spark, sf001)))
    assert "Exchange" not in p and "Join" not in p


def test_enrichment_reads_only_the_message_columns(spark, sf001):
    p = plan(store.enrich_events_job(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "key#" not in scan and "topic#" not in scan and "broker_ts#" not in scan


def test_per_key_reports_combine_map_side(spark, sf001):
    for df in (reports.customer_sentiment_summary_job(spark, sf001), topic.dedupe_raw_events_job(spark, sf001),
               reports.customer_latest_sentiment_job(spark, sf001)):
        p = plan(df)
        assert "Window" not in p
        assert "partial_" in p  # a partial aggregate runs before the shuffle


def test_hot_key_is_combined_before_the_shuffle(spark):
    # Made-up events where one customer holds a third of the rows.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), F.col("id").cast("string"))).alias("customer_id"),
        F.lit("negative").alias("sentiment_label"), F.lit(-1).alias("sentiment_score"),
        F.current_timestamp().alias("event_time")).repartition(8)
    out = reports._customer_summary(rows)
    assert out.where("customer_id = 'hot'").first().reviews == 10000
    p = plan(out)
    assert p.index("partial_count") > p.index("Exchange hashpartitioning")  # partial agg sits below it


def test_fixed_size_sample_is_a_filter(spark):
    rows = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    p = plan(C.sample_fixed_size(rows, 100, seed=1))
    assert "Sort" not in p and "TakeOrdered" not in p and "Filter" in p
