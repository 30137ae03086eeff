"""Training sentiment classifiers with Spark ML, and storing them as one unit.

A trained model is a ``PipelineModel`` (text clean-up, tokenizer, hashed term counts,
classifier) plus a one-row metadata table with the thresholds and the version string. Both
are written with Spark, so a model folder can live on any Hadoop file system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, Interaction, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import scoring as S
from moodwire.functions.hashing import draw
from moodwire.functions.text import TOKEN_PATTERN, token_bucket, tokens

NUM_FEATURES = 1 << 18
DEFAULT_REG = 0.1
LABEL = "__label"
TEXT_IN = "__text"


def with_label(rows: DataFrame) -> DataFrame:
    """Class 1 for positive, 0 for negative."""
    return rows.withColumn(LABEL, F.when(F.col("label") == "positive", 1.0).otherwise(0.0))


def split_by_row(rows: DataFrame, key: str, seed: int = 0, holdout_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """A seeded split by row key, the same whatever the partitioning (repeated lines are
    separate rows and may fall on different sides)."""
    u = draw("split", seed, F.col(key)) / F.lit(float(1 << 32))
    return rows.where(u >= holdout_share), rows.where(u < holdout_share)


def featurizer_stages(num_features: int = NUM_FEATURES) -> list:
    """Null text as empty, lower-cased tokens of 2+ letters, digits or underscores, hashed counts."""
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(text, '') AS {TEXT_IN} FROM __THIS__"),
        RegexTokenizer(inputCol=TEXT_IN, outputCol="__tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="__tokens", outputCol="features", numFeatures=num_features),
    ]


def logistic_pipeline(reg_param: float = DEFAULT_REG, num_features: int = NUM_FEATURES, max_iter: int = 100) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=featurizer_stages(num_features) + [lr])


def p_pos_of(scored: DataFrame) -> DataFrame:
    """Add p_pos (probability of class 1) and drop the pipeline's working columns."""
    out = scored.withColumn("p_pos", vector_to_array("probability")[1])
    return out.drop(TEXT_IN, "__tokens", "features", "rawPrediction", "probability", "prediction")


def holdout_metrics(scored: DataFrame) -> dict:
    """Accuracy of p_pos >= 0.5 and area under the ROC curve, against the 0/1 label."""
    acc = scored.agg(F.avg(((F.col("p_pos") >= 0.5).cast("double") == F.col(LABEL)).cast("double"))).first()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_pos", labelCol=LABEL, metricName="areaUnderROC").evaluate(scored)
    return {"holdout_accuracy": float(acc or 0.0), "holdout_auc": float(auc)}


@dataclass
class SentimentModel:
    """A trained pipeline with its three-way thresholds and version."""
    pipeline: PipelineModel
    version: str
    pos_threshold: float = S.DEFAULT_POS_THRESHOLD
    neg_threshold: float = S.DEFAULT_NEG_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Append p_pos and the four prediction fields; null text scores as empty text."""
        scored = p_pos_of(self.pipeline.transform(df))
        return scored.withColumns(S.prediction_columns(F.col("p_pos"), self.version,
                                                       self.pos_threshold, self.neg_threshold))

    def save(self, path: str) -> None:
        """Write pipeline and metadata into ``path`` (which must not exist yet)."""
        self.pipeline.write().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        meta = spark.createDataFrame([(self.version, float(self.pos_threshold), float(self.neg_threshold))],
                                     "model_version string, pos_threshold double, neg_threshold double")
        meta.coalesce(1).write.json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SentimentModel":
        """Restore a saved model; a missing path is an error."""
        meta = spark.read.schema("model_version string, pos_threshold double, neg_threshold double").json(f"{path}/meta").first()
        if meta is None:
            raise FileNotFoundError(f"no model metadata under {path}")
        return SentimentModel(PipelineModel.load(f"{path}/pipeline"), meta["model_version"],
                              meta["pos_threshold"], meta["neg_threshold"])


def train_sentiment_model(rows: DataFrame, key: str = "line_id", seed: int = 0, reg_param: float = DEFAULT_REG,
                          version: str = "spark-lr-v1") -> tuple[SentimentModel, dict]:
    """Fit the classifier on a seeded 80% of (text, label) rows and measure it on the rest."""
    labelled = with_label(rows)
    train, holdout = split_by_row(labelled, key, seed)
    train = train.persist()
    try:
        pipeline = logistic_pipeline(reg_param).fit(train)
        n_train = train.count()
    finally:
        train.unpersist()
    model = SentimentModel(pipeline, version)
    scored = p_pos_of(pipeline.transform(holdout))
    metrics = {"train_rows": n_train, "holdout_rows": holdout.count(), **holdout_metrics(scored)}
    return model, metrics


def train_margin_classifier(rows: DataFrame, key: str = "line_id", seed: int = 0, reg_param: float = 1e-3,
                            max_iter: int = 100) -> tuple[PipelineModel, DataFrame]:
    """A linear SVM (margins only) on hashed token counts; returns it and its scored holdout
    rows with margin and p_pos = logistic(margin)."""
    labelled = with_label(rows)
    train, holdout = split_by_row(labelled, key, seed)
    svm = LinearSVC(featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter)
    model = Pipeline(stages=featurizer_stages() + [svm]).fit(train)
    scored = model.transform(holdout).withColumn("margin", vector_to_array("rawPrediction")[1])
    scored = scored.withColumn("p_pos", S.logistic(F.col("margin")))
    scored = scored.withColumn("sentiment_label", S.three_way_label(F.col("p_pos")))
    return model, scored


def fit_hash_weights(rows: DataFrame, num_buckets: int, reg_param: float = 0.001,
                     max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """L2-regularised logistic weights per MD5 bucket, in the layout of ``hash_weights``.

    Minimises (1/N) sum log(1 + exp(-s (w0 + w.x))) + (reg/2) |w|^2 with w0 unpenalised, where
    x_b = tokens in bucket b / sqrt(n). Spark's LogisticRegression with standardization off
    and elasticNetParam 0 minimises exactly this. Returns one row per bucket that holds a
    token (bucket, weight) plus a null-bucket row with the intercept.
    """
    spark = rows.sparkSession
    # Every step of the fit passes over all rows, so they are dealt over all cores once.
    rows = rows.repartition(max(rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism))
    b = F.lit(int(num_buckets))
    toks = tokens(F.col("text"))
    prepared = with_label(rows).select(
        F.col(LABEL),
        F.transform(toks, lambda t: token_bucket(t, b).cast("string")).alias("__buckets"),
        F.size(toks).alias("__n"))
    prepared = prepared.withColumn("__scale", F.when(F.col("__n") > 0, 1.0 / F.sqrt(F.col("__n").cast("double"))).otherwise(0.0))
    cv = CountVectorizer(inputCol="__buckets", outputCol="__counts", vocabSize=int(num_buckets), minDF=1.0, minTF=1.0)
    inter = Interaction(inputCols=["__scale", "__counts"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = Pipeline(stages=[cv, inter, lr]).fit(prepared)
    vocab = model.stages[0].vocabulary
    coef = model.stages[2].coefficients.toArray()
    # The coefficient vector is the model itself: its size is bounded by num_buckets.
    pairs = [(int(vocab[i]), float(coef[i])) for i in range(len(vocab))] + [(None, float(model.stages[2].intercept))]
    return spark.createDataFrame(pairs, "bucket int, weight double")
