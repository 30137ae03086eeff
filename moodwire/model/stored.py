"""The stored hashed-token linear model and how it scores text.

A stored model is one ``model_versions`` row (bucket count ``B``, intercept, weight scale,
thresholds) plus its ``hash_weights`` rows (one integer weight per non-zero bucket).
For a text with tokens t_1..t_n (see ``functions.text.tokens``) and
S = sum of weight[bucket(t_i)]:

    margin = intercept + S / (weight_scale * sqrt(n))     (intercept alone when n = 0)
    p_pos  = 1 / (1 + exp(-margin))

and the three-way rule of ``functions.scoring`` turns p_pos into a prediction.

The weights become one dense ``array<int>`` literal in the plan, so scoring is a narrow
projection: no join and no shuffle, the same on a batch and on a stream. The literal's size
is bounded by ``B``, which is checked against ``MAX_BUCKETS`` when the model is loaded.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import scoring as S
from moodwire.functions.text import token_bucket, tokens

DEFAULT_VERSION = "hash-lr-v1"

# Largest bucket count accepted: 4 Mi int weights make a 16 MiB literal, shipped once per
# executor with the task binary.
MAX_BUCKETS = 1 << 22


class ModelNotFound(LookupError):
    """The requested model version is not stored."""


@dataclass(frozen=True)
class StoredModel:
    version: str
    num_buckets: int
    intercept: float
    weight_scale: float
    pos_threshold: float
    neg_threshold: float
    weights_json: str  # dense JSON array of B integers

    def weights(self) -> Column:
        """The dense weight array as a foldable literal."""
        return F.from_json(F.lit(self.weights_json), "array<int>")

    def with_thresholds(self, pos: float, neg: float) -> "StoredModel":
        return StoredModel(self.version, self.num_buckets, self.intercept, self.weight_scale,
                           float(pos), float(neg), self.weights_json)


def load_stored_model(model_versions: DataFrame, hash_weights: DataFrame,
                      version: str = DEFAULT_VERSION) -> StoredModel:
    """Load one stored model; a missing version is an error.

    Only ``hash_weights`` rows of this version are read (the filter is pushed into the scan),
    and their number is checked against the version's bucket count before anything is
    brought to the driver.
    """
    meta = model_versions.where(F.col("model_version") == version).limit(2).collect()
    if len(meta) != 1:
        raise ModelNotFound(f"model version {version!r} is not stored" if not meta else
                            f"model version {version!r} is stored more than once")
    m = meta[0]
    b = int(m["num_buckets"])
    if not 0 < b <= MAX_BUCKETS:
        raise ValueError(f"model {version!r} has {b} buckets; at most {MAX_BUCKETS} are supported")
    # Rows equal in (model_version, bucket) are copies, so one per bucket is kept.
    w = (hash_weights.where(F.col("model_version") == version)
         .select("bucket", "weight").dropDuplicates(["bucket"]))
    stats = w.agg(F.count("*").alias("n"), F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    if stats["n"] > b or (stats["n"] and (stats["lo"] < 0 or stats["hi"] >= b)):
        raise ValueError(f"hash_weights of {version!r} do not fit its {b} buckets")
    dense = [0] * b
    for r in w.collect():  # at most b rows, checked above
        dense[r["bucket"]] = int(r["weight"])
    return StoredModel(version, b, float(m["intercept"]), float(m["weight_scale"]),
                       float(m["pos_threshold"]), float(m["neg_threshold"]),
                       json.dumps(dense, separators=(",", ":")))


def load_from_tables(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> StoredModel:
    from moodwire.tables import read_table

    return load_stored_model(read_table(spark, folder, "model_versions"),
                             read_table(spark, folder, "hash_weights"), version)


def save_stored_model(spark: SparkSession, model: StoredModel, folder: str) -> None:
    """Add a model to the model tables of ``folder``; a version that is there already is an error.

    The weights are written first, so a version that readers can see is whole. Weights left by a save
    that stopped midway are copies of those written by the next one.
    """
    from moodwire import storage
    from moodwire.tables import read_table, table_path

    if storage.exists(spark, table_path(folder, "model_versions")) and \
            not read_table(spark, folder, "model_versions").where(F.col("model_version") == model.version).isEmpty():
        raise ValueError(f"model version {model.version!r} is stored already")
    version = F.lit(model.version).alias("model_version")
    (spark.range(1).select(version, F.posexplode(model.weights()).alias("bucket", "weight")).where(F.col("weight") != 0)
     .write.mode("append").parquet(table_path(folder, "hash_weights")))
    row = spark.createDataFrame([(model.num_buckets, model.intercept, model.weight_scale, model.pos_threshold, model.neg_threshold)],
                                "num_buckets int, intercept double, weight_scale double, pos_threshold double, neg_threshold double")
    row.select(version, "*", F.current_timestamp().alias("created_at")).coalesce(1).write.mode("append").parquet(table_path(folder, "model_versions"))


def margin_of(toks: Column, model: StoredModel) -> Column:
    """The model's margin for an array of tokens."""
    w, b, n = model.weights(), F.lit(model.num_buckets), F.size(toks)
    total = F.aggregate(toks, F.lit(0).cast("long"),
                        lambda acc, t: acc + F.get(w, token_bucket(t, b)).cast("long"))
    return F.when(n == 0, F.lit(model.intercept)).otherwise(
        F.lit(model.intercept) + total.cast("double") / (F.lit(model.weight_scale) * F.sqrt(n.cast("double"))))


def score(df: DataFrame, model: StoredModel, text_col: str = "text", keep_p_pos: bool = True,
          keep_n_tokens: bool = False, prefix: str = "") -> DataFrame:
    """Append p_pos (and optionally n_tokens) and the four prediction fields to ``df``.

    ``prefix`` names the new columns ``<prefix>p_pos`` etc., so two models can score one table.
    """
    tok = "__mw_tokens"
    scored = df.withColumn(tok, tokens(F.col(text_col)))
    n = F.size(F.col(tok))
    p = S.logistic(margin_of(F.col(tok), model))
    preds = S.prediction_columns(F.col(prefix + "p_pos"), model.version, model.pos_threshold, model.neg_threshold)
    scored = scored.withColumns({prefix + "n_tokens": n.cast("int"), prefix + "p_pos": p}).drop(tok)
    scored = scored.withColumns({prefix + k: v for k, v in preds.items()})
    drop = [] if keep_p_pos else [prefix + "p_pos"]
    if not keep_n_tokens:
        drop.append(prefix + "n_tokens")
    return scored.drop(*drop)
