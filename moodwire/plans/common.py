"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.model.stored import DEFAULT_VERSION, StoredModel, load_from_tables
from moodwire.operators.corpus import decode_lines, parse_labeled_lines
from moodwire.operators.enrich import enrich_events
from moodwire.operators.events import decode_events
from moodwire.operators.validate import validate_raw_events
from moodwire.tables import read_spread


def decoded_messages(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """raw_messages decoded into the six event fields, one row per message."""
    return decode_events(read_spread(spark, folder, "raw_messages"), keep=list(keep))


def parsed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """corpus_lines parsed into (line_id, text, label)."""
    lines = read_spread(spark, folder, "corpus_lines").select("line_id", "line")
    return parse_labeled_lines(decode_lines(lines))


_MODELS: dict[tuple[str, str, str], StoredModel] = {}


def stored_model(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> StoredModel:
    """A stored model, loaded once per application, folder and version (model tables are
    append-only: a version's rows never change)."""
    key = (spark.sparkContext.applicationId, folder, version)
    if key not in _MODELS:
        _MODELS[key] = load_from_tables(spark, folder, version)
    return _MODELS[key]


def enriched_messages(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION,
                      keep: tuple[str, ...] = ("msg_id",), keep_p_pos: bool = False) -> DataFrame:
    """Every raw message decoded and enriched, no validation (malformed ones score as empty text)."""
    return enrich_events(decoded_messages(spark, folder, keep), stored_model(spark, folder, version), keep_p_pos)


def valid_enriched_events(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Valid raw events (validate_raw_events), enriched; repeated messages each count."""
    checked = validate_raw_events(decoded_messages(spark, folder)).where(F.col("is_valid"))
    return enrich_events(checked, stored_model(spark, folder, version))
