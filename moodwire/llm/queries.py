"""The corpus operators applied to whole tables of a folder, with the parameters used in production.

Each function takes a session and the folder of tables. Digest columns stand in for token ids
and decoded texts, so that results can be compared without keeping those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import bpe, divergence, licences, neighbours, packing, passages, quality_model, quality_rules, sharding, simhash, substrings, toxicity
from moodwire.llm.labelled import fold
from moodwire.tables import read_table


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and their decoding: token count and SHA-256 of both."""
    ranks = bpe.read_rank_file()
    ids = read_table(spark, folder, "documents").select("doc_id", bpe.encode_column(spark, ranks).alias("ids"))
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_column(spark, ranks), 256).alias("decoded_sha256"))


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, with its coverage and place."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of fold 1 of 3."""
    docs, held_out = read_table(spark, folder, "documents"), fold(3) == 1
    model = quality_model.fit(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_model.score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), packing.read_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of fold 2 of 4."""
    docs, held_out = read_table(spark, folder, "documents"), fold(4) == 2
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdicts of the base and the standard policy for every document."""
    rows = quality_rules.ledger(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("standard-1").alias("kept"),
                       "failed_rules")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 24 with nearly equal bytes, and its place there."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one has, and where they were."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id reachable over near-duplicate links."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's use of words differs from the other sources of its language and from the language."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    cut = substrings.remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
