"""Each job whose result SQL can state equals its reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from moodwire.plans import reference_sql as R
from moodwire.plans import intake, reports, scoring, store, topic
from tests.conftest import data_dir
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "scan_labeled_text": (intake.scan_labeled_text_job, R.SCANNED_CORPUS_LINES, ()),
    "parse_labeled_lines": (intake.parse_labeled_lines_job, R.PARSED_CORPUS_LINES, ()),
    "corpus_label_balance": (intake.corpus_label_balance_job, R.CORPUS_BALANCE_PER_FILE, ()),
    "clean_review_text": (intake.clean_review_text_job, R.CLEANED_REVIEWS, ()),
    "decode_events_json": (topic.decode_events_json_job, R.DECODED_MESSAGES, ()),
    "validate_raw_events": (topic.validate_raw_events_job, R.VALIDATED_MESSAGES, ()),
    "validate_enriched_events": (lambda s, f: topic.validate_enriched_events_job(s, f).drop("is_valid"),
                                 R.VALIDATED_STORE_DOCUMENTS, ()),
    "quarantine_invalid_events": (lambda s, f: topic.quarantine_invalid_events_job(s, f).drop("value"),
                                  R.QUARANTINED_MESSAGES, ()),
    "duplicate_event_report": (topic.duplicate_event_report_job, R.REPEATED_EVENT_IDS, ()),
    "dedupe_raw_events": (topic.dedupe_raw_events_job, R.FIRST_DELIVERY_PER_EVENT, ()),
    "metadata_source_counts": (topic.metadata_source_counts_job, R.MESSAGES_PER_SOURCE_AND_CHANNEL, ()),
    "event_lateness_profile": (topic.event_lateness_profile_job, R.LATENESS_PER_ARRIVAL_DAY, ()),
    "find_unstored_events": (topic.find_unstored_events_job, R.UNSTORED_EVENTS, ()),
    "store_vs_topic_reconciliation": (topic.store_vs_topic_reconciliation_job, R.RECONCILIATION_PER_ARRIVAL_DAY, ()),
    "score_texts": (scoring.score_texts_job, R.SCORED_REVIEW_TEXTS, ()),
    "score_shared_documents": (scoring.score_shared_documents_job, R.SCORED_DOCUMENTS, ()),
    "vectorize_text": (scoring.vectorize_text_job, R.HASHED_TOKEN_COUNTS, ()),
    "score_prediction_requests": (scoring.score_prediction_requests_job, R.ANSWERED_PREDICTION_REQUESTS, ()),
    "model_version_comparison": (scoring.model_version_comparison_job, R.MODEL_AGREEMENT, ()),
    "evaluate_model_on_corpus": (scoring.evaluate_model_on_corpus_job, R.CORPUS_CONFUSION, ()),
    "threshold_sweep": (scoring.threshold_sweep_job, R.THRESHOLD_SWEEP_COUNTS, ()),
    "corpus_token_polarity": (scoring.corpus_token_polarity_job, R.CORPUS_TOKEN_POLARITY, ()),
    "sentiment_by_channel": (reports.sentiment_by_channel_job, R.SENTIMENT_PER_CHANNEL, ()),
    "daily_sentiment_trend": (reports.daily_sentiment_trend_job, R.DAILY_SENTIMENT_SHARES, ()),
    "customer_sentiment_summary": (reports.customer_sentiment_summary_job, R.CUSTOMER_SENTIMENT_SUMMARIES, ()),
    "top_negative_customers": (reports.top_negative_customers_job, R.TOP_NEGATIVE_CUSTOMERS, ()),
    "error_rate_by_hour": (reports.error_rate_by_hour_job, R.ERROR_SHARE_PER_STORAGE_HOUR, ()),
    "customer_latest_sentiment": (reports.customer_latest_sentiment_job, R.LATEST_STORED_SENTIMENT_PER_CUSTOMER, ()),
    "enrich_events": (store.enrich_events_job, R.ENRICHED_MESSAGES, ()),
    "rescore_enriched_store": (store.rescore_enriched_store_job, R.RESCORED_STORE, ()),
    "dedupe_enriched_store": (lambda s, f: store.dedupe_enriched_store_job(s, f), R.STORE_COPY_GROUPS, ()),
    "upsert_enriched_store": (store.upsert_enriched_store_job, R.UPSERTED_STORE, ()),
    "channel_quality_report": (reports.channel_quality_report_job, R.CHANNEL_QUALITY, ()),
    "store_rescore_impact": (reports.store_rescore_impact_job, R.RESCORE_IMPACT, ()),
}


_CONNECTIONS: dict = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_dir(), tables)
    job, sql, map_cols = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(_con(folder), sql, map_cols)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"{name}: {len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
