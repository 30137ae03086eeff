"""Training jobs over the labelled corpus."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import scoring as S
from moodwire.functions.hashing import draw
from moodwire.model import train as T
from moodwire.model.calibrate import recalibrate
from moodwire.model.stored import DEFAULT_VERSION, save_stored_model
from moodwire.plans.common import decoded_messages, parsed_corpus, stored_model
from moodwire.session import new_run_dir
from moodwire.tables import read_spread, read_table

TRAINED_VERSION = "spark-lr-v1"


def train_sentiment_model_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    _, m = T.train_sentiment_model(parsed_corpus(spark, folder), seed=seed)
    return spark.createDataFrame([(m["train_rows"], m["holdout_rows"], m["holdout_accuracy"], m["holdout_auc"])],
                                 "train_rows bigint, holdout_rows bigint, holdout_accuracy double, holdout_auc double")


def train_and_publish_model(spark: SparkSession, rows: DataFrame, model_path: str, version: str = TRAINED_VERSION,
                            seed: int = 0) -> dict:
    """Train on 80% of the rows, save with thresholds and version, reload, and measure the
    reloaded model on the 20% holdout (so what is published is what was checked)."""
    model, m = T.train_sentiment_model(rows, seed=seed, version=version)
    model.save(model_path)
    reloaded = T.SentimentModel.load(spark, model_path)
    _, holdout = T.split_by_row(T.with_label(rows), "line_id", seed)
    metrics = T.holdout_metrics(T.p_pos_of(reloaded.pipeline.transform(holdout)))
    return {"model_version": reloaded.version, "train_rows": m["train_rows"], "holdout_rows": m["holdout_rows"], **metrics}


def train_and_publish_model_job(spark: SparkSession, folder: str) -> DataFrame:
    r = train_and_publish_model(spark, parsed_corpus(spark, folder), new_run_dir(spark, "model"))
    return spark.createDataFrame([(r["model_version"], r["train_rows"], r["holdout_rows"], r["holdout_accuracy"], r["holdout_auc"])],
                                 "model_version string, train_rows bigint, holdout_rows bigint, holdout_accuracy double, holdout_auc double")


def _trained(spark: SparkSession, folder: str, seed: int = 0) -> T.SentimentModel:
    model, _ = T.train_sentiment_model(parsed_corpus(spark, folder), seed=seed, version=TRAINED_VERSION)
    path = new_run_dir(spark, "model")
    model.save(path)
    return T.SentimentModel.load(spark, path)


def predict_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    model = _trained(spark, folder)
    rows = read_spread(spark, folder, "review_rows").select("row_id", "text")
    scored = T.p_pos_of(model.pipeline.transform(rows))
    return scored.select("row_id", (F.lit(1.0) - F.col("p_pos")).alias("p_neg"), "p_pos")


def model_save_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score review rows with a model before saving and after loading it in a fresh session."""
    model, _ = T.train_sentiment_model(parsed_corpus(spark, folder), version=TRAINED_VERSION)
    path = new_run_dir(spark, "model")
    model.save(path)
    fresh = spark.newSession()
    loaded = T.SentimentModel.load(fresh, path)
    rows = read_spread(spark, folder, "review_rows").select("row_id", "text")
    before = model.score(rows).select("row_id", "text", F.col("p_pos").alias("p_pos_saved"),
                                      F.col("sentiment_label").alias("label_saved"))
    after = loaded.score(before).withColumnsRenamed({"p_pos": "p_pos_loaded", "sentiment_label": "label_loaded"})
    return after.select("row_id", "p_pos_saved", "p_pos_loaded", "label_saved", "label_loaded", "model_version")


def enrich_events_trained_model_job(spark: SparkSession, folder: str) -> DataFrame:
    model = _trained(spark, folder)
    d = decoded_messages(spark, folder)
    return model.score(d).select("msg_id", "event_id", "customer_id", "text", "channel", "timestamp_utc", "metadata",
                                 "p_pos", "sentiment_label", "sentiment_score", "confidence", "model_version")


def train_margin_classifier_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    _, scored = T.train_margin_classifier(parsed_corpus(spark, folder), seed=seed)
    return scored.select("line_id", "label", "margin", "p_pos", "sentiment_label")


def fit_hash_weights_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    meta = read_table(spark, folder, "model_versions").where(F.col("model_version") == version).first()
    if meta is None:
        raise LookupError(f"model version {version!r} is not stored")
    return T.fit_hash_weights(parsed_corpus(spark, folder), int(meta["num_buckets"]))


# The regularisation strengths tried by cross-validation.
REG_GRID = [0.0001, 0.001, 0.01, 0.1]


def cross_validate_regularization(rows: DataFrame, key: str = "line_id", seed: int = 0, folds: int = 5,
                                  grid: list[float] = REG_GRID, parallelism: int = 3) -> list[tuple[float, int, float, bool]]:
    """k seeded folds by row; for each strength, fit on k-1 folds and measure accuracy
    (p_pos >= 0.5) on the held-out fold. Features are computed once and reused.

    Every step of a fit sends the driver a number per feature. So features that are the same in all rows,
    mostly buckets without a token, are left out first: their weights would be 0 in every fit."""
    featurizer = T.Pipeline(stages=T.featurizer_stages()).fit(rows)
    hashed = (featurizer.transform(T.with_label(rows))
              .withColumn("__fold", F.pmod(draw("fold", seed, F.col(key)), F.lit(folds)).cast("int"))
              .select(T.LABEL, "features", "__fold"))
    varying = VarianceThresholdSelector(featuresCol="features", outputCol="__varying").fit(hashed)
    if varying.selectedFeatures:
        hashed = varying.transform(hashed).select(T.LABEL, F.col("__varying").alias("features"), "__fold")
    feats = hashed.persist()

    def fold_accuracy(reg: float, k: int) -> float:
        lr = T.LogisticRegression(featuresCol="features", labelCol=T.LABEL, regParam=reg, maxIter=100)
        m = lr.fit(feats.where(F.col("__fold") != k))
        held = m.transform(feats.where(F.col("__fold") == k)).withColumn("p_pos", T.vector_to_array("probability")[1])
        return held.agg(F.avg(((F.col("p_pos") >= 0.5).cast("double") == F.col(T.LABEL)).cast("double"))).first()[0]

    try:
        feats.count()
        # The fits are independent Spark jobs; running them side by side keeps executors busy.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            accs = {(reg, k): pool.submit(fold_accuracy, reg, k) for reg in grid for k in range(folds)}
            results = [(reg, folds, float(sum(accs[(reg, k)].result() for k in range(folds)) / folds)) for reg in grid]
    finally:
        feats.unpersist()
    best = max(results, key=lambda r: (r[2], -r[0]))
    return [(reg, k, acc, (reg, k, acc) == best) for reg, k, acc in results]


def cross_validate_regularization_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    rows = cross_validate_regularization(parsed_corpus(spark, folder), seed=seed)
    return spark.createDataFrame(rows, "reg_param double, folds int, mean_accuracy double, chosen boolean")


def train_on_labelled_documents(spark: SparkSession, corpus: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Train the classifier on any (key, text, label) table and report holdout AUC."""
    _, m = T.train_sentiment_model(corpus, key=key, seed=seed)
    return spark.createDataFrame([(m["train_rows"], m["holdout_rows"], m["holdout_auc"])],
                                 "train_rows bigint, holdout_rows bigint, holdout_auc double")


def recalibrate_stored_model_job(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Correct a stored model's probabilities against the labelled corpus and save it as a new version in model tables of its own."""
    done = recalibrate(stored_model(spark, folder, version), parsed_corpus(spark, folder))
    save_stored_model(spark, done.model, new_run_dir(spark, "calibrated_model"))
    return spark.createDataFrame([(done.model.version, done.lines, done.slope, done.shift, done.loss_before, done.loss_after)],
                                 "model_version string, lines bigint, slope double, shift double, loss_before double, loss_after double")
