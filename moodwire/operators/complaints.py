"""Words that negative reviews use more often than before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import tokens


def rising_words(reviews: DataFrame, since: datetime, recent: timedelta = timedelta(days=7),
                 earlier: timedelta = timedelta(days=21)) -> DataFrame:
    """Per word: how many ``reviews`` contain it in the ``recent`` time from ``since`` and in the ``earlier`` time
    before it, and the z-score of the change in its share of the reviews.

    A positive z means that the word became more common; it is null where one period has no reviews or
    every review has the word. Needs text and event_time; ``since`` names its time zone.
    """
    start, end, new = (F.timestamp_micros(F.lit(round(t.timestamp() * 1_000_000)).cast("long"))
                       for t in (since - earlier, since + recent, since))
    at = F.col("event_time")
    kept = reviews.where((at >= start) & (at < end)).select("text", (at >= new).alias("is_new"))

    def counts(new_name: str, old_name: str):
        return F.count_if("is_new").alias(new_name), F.count_if(~F.col("is_new")).alias(old_name)

    words = (kept.select(F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"), "is_new")
             .groupBy("word").agg(*counts("recent", "earlier")))
    # One row for the whole table, read as a scalar subquery.
    totals = kept.agg(*counts("n", "m")).select(F.struct("n", "m")).scalar()
    n, m = (totals.getField(k).cast("double") for k in ("n", "m"))
    having = (F.col("recent") + F.col("earlier")).cast("double")
    variance = n * m * having * (n + m - having) / (n + m)
    z = F.when(variance > 0, (F.col("recent") * m - F.col("earlier") * n) / F.sqrt(variance))
    return words.select("word", "recent", "earlier", z.alias("z"))
