"""What each customer wrote shortly before an event, as input for models of customers.

A history spans many hours. Whole hours inside it come from hourly sums; only the hour in which it
starts and the event's own hour are read event by event. A task therefore holds at most one hour of
a customer's events, however much that customer writes in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def customer_history(events: DataFrame, hours: int = 168) -> DataFrame:
    """``events`` with prior_reviews, prior_negative, prior_mean_score and previous_event_time.

    They describe the same customer's events in the ``hours`` before each event's ``event_time``, the first
    instant included and the event's own instant not. Without such events the counts are 0 and
    the others null. Null customers share a history like any other value. Needs customer_id,
    event_time, sentiment_label and sentiment_score.
    """
    at = F.unix_micros("event_time")
    own = events.withColumns({"__at": at, "__hour": F.floor(at / F.lit(HOUR)), "__one": F.lit(1),
                              "__bad": (F.col("sentiment_label") == "negative").cast("int"), "__score": F.col("sentiment_score")})

    def sums(over, when: Column | None = None) -> dict[str, Column]:
        def kept(c: str) -> Column:
            return F.col(c) if when is None else F.when(when, F.col(c))
        return {"n": F.sum(kept("__one")).over(over), "bad": F.sum(kept("__bad")).over(over),
                "score": F.sum(kept("__score")).over(over), "last": F.max(kept("__last")).over(over)}

    hourly = own.groupBy("customer_id", "__hour").agg(
        F.sum("__one").alias("__one"), F.sum("__bad").alias("__bad"), F.sum("__score").alias("__score"), F.max("__at").alias("__last"))
    between = W.partitionBy("customer_id").orderBy("__hour").rangeBetween(1 - hours, -1)
    hourly = hourly.select("customer_id", "__hour", *(c.alias(f"__whole_{k}") for k, c in sums(between).items()))

    # Events ``hours`` earlier are laid over the hour they reach into: those still inside an event's
    # history come at or after it there, and those of its own hour that precede it come before.
    columns = ["customer_id", "__hour", "__at", "__one", "__bad", "__score"]
    earlier = own.select(*columns).withColumns({"__last": F.col("__at"), "__hour": F.col("__hour") + hours, "__at": F.col("__at") + hours * HOUR})
    rows = own.withColumn("__last", F.col("__at")).withColumn("__shifted", F.lit(False)) \
        .unionByName(earlier.withColumn("__shifted", F.lit(True)), allowMissingColumns=True)
    hour = W.partitionBy("customer_id", "__hour").orderBy("__at")
    first = sums(hour.rangeBetween(0, W.unboundedFollowing), F.col("__shifted"))
    last = sums(hour.rangeBetween(W.unboundedPreceding, -1), ~F.col("__shifted"))
    rows = rows.select("*", *(c.alias(f"__{part}_{k}") for part, found in (("first", first), ("final", last)) for k, c in found.items())).where(~F.col("__shifted"))

    joined = rows.join(hourly.withColumnsRenamed({"customer_id": "__customer", "__hour": "__of"}),
                       F.col("customer_id").eqNullSafe(F.col("__customer")) & (F.col("__hour") == F.col("__of")))

    def total(k: str) -> Column:
        return sum((F.coalesce(f"__{part}_{k}", F.lit(0)) for part in ("first", "whole", "final")), F.lit(0)).cast("long")

    return joined.select(*events.columns, total("n").alias("prior_reviews"), total("bad").alias("prior_negative"),
                         F.when(total("n") > 0, total("score") / total("n")).alias("prior_mean_score"),
                         F.timestamp_micros(F.coalesce("__final_last", "__whole_last", "__first_last")).alias("previous_event_time"))
