"""Scoring jobs with the stored hashed-token models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire import storage
from moodwire.functions import scoring as S
from moodwire.functions.text import token_bucket, tokens
from moodwire.model.stored import DEFAULT_VERSION, load_stored_model, score
from moodwire.operators.events import clean_review_text
from moodwire.plans.common import enriched_messages, parsed_corpus, stored_model
from moodwire.session import new_run_dir
from moodwire.tables import read_spread, read_table

PREDICTION = ["sentiment_label", "sentiment_score", "confidence", "model_version"]


def score_texts_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    rows = read_spread(spark, folder, "review_rows").select("row_id", "text")
    return score(rows, stored_model(spark, folder, version), keep_n_tokens=True).select(
        "row_id", "n_tokens", "p_pos", *PREDICTION)


def score_shared_documents_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    docs = read_spread(spark, folder, "documents").select("doc_id", "text")
    return score(docs, stored_model(spark, folder, version), keep_n_tokens=True).select(
        "doc_id", "n_tokens", "p_pos", *PREDICTION)


def vectorize(df: DataFrame, key: str, num_buckets: int, text_col: str = "text") -> DataFrame:
    """Hashed token counts: one row per (key, bucket) with tf and the row's n_tokens; a row
    with no tokens gives one row with a null bucket and tf 0."""
    found = F.transform(tokens(F.col(text_col)), lambda t: token_bucket(t, F.lit(num_buckets)))
    rows = df.select(F.col(key), F.array_sort(found).alias("b")).withColumn("n_tokens", F.size("b"))
    # Equal buckets stand together once sorted: a run's length is its last place less the one before.
    n, b = F.col("n_tokens"), F.col("b")
    last = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == n - 1) | (F.get(b, i) != F.get(b, i + 1)))
    rows = rows.withColumn("last", F.when(n > 0, last))
    runs = F.transform("last", lambda at, k: F.struct(
        F.get(b, at).alias("bucket"), (at - F.coalesce(F.get("last", k - 1), F.lit(-1))).alias("tf")))
    return (rows.select(key, "n_tokens", F.explode_outer(runs).alias("run"))
            .select(key, "run.bucket", F.coalesce("run.tf", F.lit(0)).alias("tf"), "n_tokens"))


def vectorize_text_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    meta = read_table(spark, folder, "model_versions").where(F.col("model_version") == version).first()
    if meta is None:
        raise LookupError(f"model version {version!r} is not stored")
    return vectorize(read_spread(spark, folder, "review_rows").select("row_id", "text"), "row_id", int(meta["num_buckets"]))


def score_prediction_requests(spark: SparkSession, requests: DataFrame, model_versions: DataFrame,
                              hash_weights: DataFrame, rejects_root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Answer prediction requests (row_id, text, customer_id). The model is loaded once before
    scoring (a missing model is fatal); a request without text is written to ``rejects_root``
    with its reason and gets no answer; empty or blank text is scored as given."""
    model = load_stored_model(model_versions, hash_weights, version)
    storage.write_version(requests.where(F.col("text").isNull())
                          .withColumn("reason", F.lit("missing_text")), rejects_root)
    accepted = requests.where(F.col("text").isNotNull())
    return score(accepted, model, keep_p_pos=False).select("row_id", *PREDICTION)


def score_prediction_requests_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    req = read_spread(spark, folder, "review_rows").select("row_id", "text", "customer_id")
    return score_prediction_requests(spark, req, read_table(spark, folder, "model_versions"),
                                     read_table(spark, folder, "hash_weights"),
                                     new_run_dir(spark, "prediction_rejects"), version)


def model_version_comparison_job(spark: SparkSession, folder: str, version_a: str = DEFAULT_VERSION,
                                 version_b: str = "hash-lr-v2") -> DataFrame:
    """How two stored models label the same cleaned review texts."""
    rows = clean_review_text(read_spread(spark, folder, "review_rows")).select("row_id", "text")
    a = score(rows, stored_model(spark, folder, version_a), keep_p_pos=False, prefix="a_")
    b = score(a, stored_model(spark, folder, version_b), keep_p_pos=False, prefix="b_")
    return b.groupBy(F.col("a_sentiment_label").alias("label_a"), F.col("b_sentiment_label").alias("label_b")).agg(
        F.count(F.lit(1)).alias("reviews"))


def evaluate_model_on_corpus_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Confusion table of a stored model's three-way labels against the corpus labels."""
    scored = score(parsed_corpus(spark, folder), stored_model(spark, folder, version))
    return scored.groupBy("label", "sentiment_label").agg(F.count(F.lit(1)).alias("rows"), F.avg("p_pos").alias("mean_p_pos"))


# The threshold pairs a sweep tries, as (pos_threshold, neg_threshold).
SWEEP_PAIRS = [(0.50, 0.50), (0.55, 0.45), (0.60, 0.40), (0.65, 0.35), (0.70, 0.30),
               (0.75, 0.25), (0.80, 0.20), (0.85, 0.15), (0.90, 0.10)]


def threshold_sweep_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Label counts under each threshold pair, in one scan: every pair's counts are conditional
    sums of the same aggregation, then unpivoted into one row per pair."""
    p = F.col("p_pos")
    scored = enriched_messages(spark, folder, version, keep=(), keep_p_pos=True).select("p_pos")
    aggs = []
    for i, (pos, neg) in enumerate(SWEEP_PAIRS):
        label = S.three_way_label(p, pos, neg)
        for lab in S.LABELS:
            aggs.append(F.count(F.when(label == lab, 1)).alias(f"{lab}_{i}"))
    wide = scored.agg(*aggs)
    stack = ", ".join(f"{pos}D, {neg}D, {S.POSITIVE}_{i}, {S.NEUTRAL}_{i}, {S.NEGATIVE}_{i}"
                      for i, (pos, neg) in enumerate(SWEEP_PAIRS))
    return wide.selectExpr(
        f"stack({len(SWEEP_PAIRS)}, {stack}) as (pos_threshold, neg_threshold, positive, neutral, negative)")


def threshold_quality_on_reviews_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """How well each pair of thresholds reproduces the reviews' own labels: correct ones and mean F1.

    A review matters only through its label and the thresholds that its p_pos reaches, so reviews
    are first counted per such cell (a few hundred at most), and only cells are judged per pair.
    """
    pos = [round(0.5 + 0.05 * i, 2) for i in range(10)]
    neg = [round(0.05 + 0.05 * i, 2) for i in range(10)]
    labelled = clean_review_text(read_spread(spark, folder, "review_rows")).where(F.col("label").isin(*S.LABELS))
    p = F.col("p_pos")
    cells = score(labelled.select("text", "label"), stored_model(spark, folder, version)).groupBy(
        "label", F.size(F.filter(F.lit(pos), lambda t: p >= t)).alias("above"),
        F.size(F.filter(F.lit(neg), lambda t: p <= t)).alias("below")).agg(F.count(F.lit(1)).alias("n"))
    none = spark.range(1).select(F.lit(S.NEUTRAL).alias("label"), F.lit(0).alias("above"), F.lit(0).alias("below"), F.lit(0).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("pos_threshold"), F.lit(b).alias("neg_threshold"), F.lit(i).alias("i"), F.lit(j).alias("j"))
                      for i, a in enumerate(pos) for j, b in enumerate(neg)])
    judged = cells.unionByName(none).select("*", F.inline(pairs)).withColumn(
        "predicted", F.when(F.col("above") > F.col("i"), S.POSITIVE)
        .when(F.col("below") >= len(neg) - F.col("j"), S.NEGATIVE).otherwise(S.NEUTRAL))

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def f1(label: str):
        own, said = F.col("label") == label, F.col("predicted") == label
        size = total(own) + total(said)
        return F.when(size > 0, 2 * total(own & said) / size).otherwise(0.0)

    return judged.groupBy("pos_threshold", "neg_threshold").agg(
        F.sum("n").alias("reviews"), total(F.col("label") == F.col("predicted")).alias("correct"),
        (sum(f1(label) for label in S.LABELS) / 3).alias("macro_f1"))


# The quantiles reported for threshold tuning.
P_POS_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_p_pos_quantiles_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION,
                               accuracy: int = 10_000) -> DataFrame:
    """Quantiles of p_pos over every raw message (Greenwald-Khanna summaries merged map-side;
    rank error about 1/accuracy). Each value is one of the observed p_pos values."""
    scored = enriched_messages(spark, folder, version, keep=(), keep_p_pos=True)
    qs = F.array(*[F.lit(q) for q in P_POS_QUANTILES])
    est = scored.agg(F.percentile_approx("p_pos", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "p_pos")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), "p_pos")


def corpus_token_polarity_job(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The k tokens most indicative of each label in the parsed corpus.

    For a token seen c_pos times in positive and c_neg times in negative lines (repeats count),
    with P and N the label totals of token occurrences and V the distinct tokens:
    log_odds = ln((c_pos + 1) / (P + V)) - ln((c_neg + 1) / (N + V)). The added
    ones hold rare tokens back. One row per (label, rank); positive ranks by highest
    log_odds, negative by lowest, ties by token. Token counts are combined map-side, so a very
    common token costs one row per task before the shuffle.
    """
    parsed = parsed_corpus(spark, folder)
    toks = parsed.select("label", F.explode(tokens(F.col("text"))).alias("token"))
    counts = (toks.groupBy("token").agg(F.count(F.when(F.col("label") == "positive", 1)).alias("c_pos"),
                                        F.count(F.when(F.col("label") == "negative", 1)).alias("c_neg")))
    totals = counts.agg(F.sum("c_pos"), F.sum("c_neg"), F.count(F.lit(1))).first()
    p, n, v = (totals[0] or 0), (totals[1] or 0), (totals[2] or 0)
    if v == 0:
        return spark.createDataFrame([], "label string, rank int, token string, c_pos bigint, c_neg bigint, log_odds double")
    scored = counts.withColumn("log_odds", F.log((F.col("c_pos") + 1) / F.lit(float(p + v)))
                               - F.log((F.col("c_neg") + 1) / F.lit(float(n + v))))
    top_pos = scored.orderBy(F.desc("log_odds"), "token").limit(k).withColumn("label", F.lit("positive"))
    top_neg = scored.orderBy(F.asc("log_odds"), "token").limit(k).withColumn("label", F.lit("negative"))
    w_pos = Window.orderBy(F.desc("log_odds"), "token")
    w_neg = Window.orderBy(F.asc("log_odds"), "token")
    return (top_pos.withColumn("rank", F.row_number().over(w_pos))
            .unionByName(top_neg.withColumn("rank", F.row_number().over(w_neg)))
            .select("label", F.col("rank").cast("int"), "token", "c_pos", "c_neg", "log_odds"))
