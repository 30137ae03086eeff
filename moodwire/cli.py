"""Command-line entry points, for ``spark-submit`` or ``python -m moodwire``.

    python -m moodwire sample-csv     --corpus PATH [--corpus-format parquet|text] --out DIR [--n 50000] [--seed 0]
    python -m moodwire publish-reviews --reviews PATH --topic LOCATION [--csv] [--format parquet|kafka]
    python -m moodwire score-requests --requests PATH --models DIR --out DIR --rejects DIR [--version V]
    python -m moodwire stream-enrich  --topic LOCATION (--models DIR | --scorer MODULE:FUNCTION | --trained-model DIR)
                                      --store DIR --checkpoint DIR
                                      [--enriched-topic LOCATION] [--metrics DIR] [--format parquet|kafka]
                                      [--topic-name T] [--enriched-format F] [--enriched-topic-name T]
                                      [--store-format parquet|mongodb] [--store-option KEY=VALUE ...]
                                      [--starting-offsets latest|earliest] [--on-error fail|continue]
                                      [--available-now]
    python -m moodwire compact-store  --store DIR
    python -m moodwire stream-intake  --landing DIR --topic LOCATION --checkpoint DIR [--available-now]

Each command prints one JSON line reporting what it wrote.
"""

from __future__ import annotations

import argparse
import json
import sys

from moodwire.session import build_session


def _sample_csv(spark, a) -> dict:
    from moodwire.plans.intake import corpus_to_sample_csv

    path, rows = corpus_to_sample_csv(spark, a.corpus, a.out, a.n, a.seed, a.corpus_format)
    return {"written": path, "rows": rows}


def _publish_reviews(spark, a) -> dict:
    from moodwire.plans.intake import reviews_to_raw_topic

    sent = reviews_to_raw_topic(spark, a.reviews, a.topic, a.format, a.topic_name, a.seed, a.source,
                                "csv" if a.csv else "parquet")
    return {"events_sent": sent}


def _score_requests(spark, a) -> dict:
    from moodwire import storage
    from moodwire.plans.scoring import score_prediction_requests
    from moodwire.tables import read_table

    reader = spark.read.option("header", "true") if a.requests.endswith(".csv") else spark.read
    req = reader.load(a.requests, format="csv" if a.requests.endswith(".csv") else "parquet")
    answers = score_prediction_requests(spark, req.select("row_id", "text", "customer_id"),
                                        read_table(spark, a.models, "model_versions"),
                                        read_table(spark, a.models, "hash_weights"), a.rejects, a.version)
    path = storage.write_version(answers, a.out)
    return {"written": path, "answers": spark.read.parquet(path).count()}


def _stream_enrich(spark, a) -> dict:
    from functools import partial
    from importlib import import_module

    from moodwire.model.stored import load_from_tables
    from moodwire.model.train import SentimentModel
    from moodwire.operators.enrich import enrich_with_external_scorer
    from moodwire.streaming.enrich import read_metrics, start_enrichment

    if a.scorer:
        module, name = a.scorer.split(":")
        model = partial(enrich_with_external_scorer, open_scorer=getattr(import_module(module), name), version=a.version)
    elif a.trained_model:
        model = SentimentModel.load(spark, a.trained_model)
    else:
        model = load_from_tables(spark, a.models, a.version)
    q = start_enrichment(spark, a.topic, model, a.checkpoint, a.store, a.enriched_topic, a.metrics, a.format,
                         a.starting_offsets, a.max_per_trigger, a.on_error, a.available_now, raw_topic=a.topic_name,
                         topic=a.enriched_topic_name, store_fmt=a.store_format,
                         store_options=dict(o.split("=", 1) for o in a.store_option),
                         **({"topic_fmt": a.enriched_format} if a.enriched_format else {}))
    q.awaitTermination()
    out = {"query_id": str(q.id)}
    if a.metrics:
        totals = read_metrics(spark, a.metrics).groupBy("sink").sum("rows").collect()
        out["rows_written"] = {sink: rows for sink, rows in sorted(map(tuple, totals))}
    return out


def _compact_store(spark, a) -> dict:
    from moodwire.sinks.store import compact_store

    return compact_store(spark, a.store)


def _stream_intake(spark, a) -> dict:
    from moodwire.streaming.intake import start_reviews_to_raw_topic

    q = start_reviews_to_raw_topic(spark, a.landing, a.topic, a.checkpoint, a.format, a.topic_name, a.seed,
                                   a.max_files_per_trigger, a.available_now)
    q.awaitTermination()
    return {"query_id": str(q.id)}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="moodwire")
    sub = p.add_subparsers(dest="cmd", required=True)

    s = sub.add_parser("sample-csv", help="parse the labelled corpus, sample N rows, write text,label CSV")
    s.add_argument("--corpus", required=True)
    s.add_argument("--corpus-format", default="parquet", choices=["parquet", "text"])
    s.add_argument("--out", required=True)
    s.add_argument("--n", type=int, default=50_000)
    s.add_argument("--seed", type=int, default=0)
    s.set_defaults(fn=_sample_csv)

    s = sub.add_parser("publish-reviews", help="turn a review table into raw events and publish them")
    s.add_argument("--reviews", required=True)
    s.add_argument("--topic", required=True)
    s.add_argument("--csv", action="store_true", help="the review input is CSV with a header")
    s.add_argument("--format", default="parquet")
    s.add_argument("--topic-name", default="reviews_raw")
    s.add_argument("--seed", type=int, default=0)
    s.add_argument("--source", default="amazon_reviews_stream")
    s.set_defaults(fn=_publish_reviews)

    s = sub.add_parser("score-requests", help="answer prediction requests with a stored model")
    s.add_argument("--requests", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--rejects", required=True)
    s.add_argument("--version", default="hash-lr-v1")
    s.set_defaults(fn=_score_requests)

    s = sub.add_parser("stream-enrich", help="enrich the raw topic into the store and the enriched topic")
    s.add_argument("--topic", required=True)
    scorer = s.add_mutually_exclusive_group(required=True)
    scorer.add_argument("--models", help="folder of stored model tables")
    scorer.add_argument("--trained-model", help="folder of a saved trained model")
    scorer.add_argument("--scorer", metavar="MODULE:FUNCTION", help="opens a connection to an outside scorer, once per task")
    s.add_argument("--store", help="folder of a Parquet store")
    s.add_argument("--store-format", default="parquet")
    s.add_argument("--store-option", action="append", default=[], metavar="KEY=VALUE")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--enriched-topic")
    s.add_argument("--enriched-format", help="default: kafka if --format is, else parquet")
    s.add_argument("--enriched-topic-name", default="reviews_enriched")
    s.add_argument("--topic-name", default="reviews_raw")
    s.add_argument("--metrics")
    s.add_argument("--format", default="parquet")
    s.add_argument("--version", default="hash-lr-v1")
    s.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    s.add_argument("--max-per-trigger", type=int)
    s.add_argument("--on-error", default="fail", choices=["fail", "continue"])
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(fn=_stream_enrich)

    s = sub.add_parser("compact-store", help="rewrite a Parquet store's many small batch files as few larger ones")
    s.add_argument("--store", required=True)
    s.set_defaults(fn=_compact_store)

    s = sub.add_parser("stream-intake", help="publish review CSV files as raw events as they land")
    s.add_argument("--landing", required=True)
    s.add_argument("--topic", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--format", default="parquet")
    s.add_argument("--topic-name", default="reviews_raw")
    s.add_argument("--seed", type=int, default=0)
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(fn=_stream_intake)

    a = p.parse_args(argv)
    spark = build_session()
    print(json.dumps(a.fn(spark, a), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
