"""One alert for each customer who writes several negative reviews within a few days.

Reviews may arrive in any order and as late as they like, so no review is forgotten before its customer
has been alerted. What is kept stays small all the same: a customer without an alert has, in any span of the
length in question, fewer different reviews than an alert needs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moodwire import storage
from moodwire.model.stored import StoredModel
from moodwire.streaming.common import start, starting_offsets_for
from moodwire.streaming.stateful import WriteBatches, valid_enriched_stream

ALERT_SCHEMA = "customer_id string, event_ids array<string>"
Review = tuple[int, str]  # time in microseconds, event id


def needed(reviews: Iterable[Review], count: int, within: int) -> tuple[bool, list[Review]]:
    """(True, ``count`` reviews with different ids at most ``within`` apart) if there are such; otherwise
    (False, the reviews that later ones could complete).

    Of one id's times, one that lies between two others at most ``within`` apart is left out: whatever it
    could complete, one of those two completes as well.
    """
    times = defaultdict(list)
    for at, event in sorted(set(reviews)):
        seen = times[event]
        if len(seen) > 1 and at - seen[-2] <= within:
            seen[-1] = at
        else:
            seen.append(at)
    kept = sorted((at, event) for event, seen in times.items() for at in seen)
    inside, first = Counter(), 0
    for last, (at, event) in enumerate(kept):
        inside[event] += 1
        while at - kept[first][0] > within:
            left = kept[first][1]
            inside[left] -= 1
            if not inside[left]:
                del inside[left]
            first += 1
        if len(inside) >= count:
            return True, [(t, e) for e, t in {e: t for t, e in kept[first:last + 1]}.items()][:count]
    return False, kept


def _needed_only(count: int, within: int):
    """Per Arrow batch, only the reviews that matter: what a busy customer sends to one task shrinks to ``count`` a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(customer, event, at) for customer, own in batch.groupby("customer_id", sort=False)
                    for at, event in needed(zip(own["at"].tolist(), own["event_id"]), count, within)[1]]
            yield pd.DataFrame(rows, columns=["customer_id", "event_id", "at"])
    return run


def _alert_once(count: int, within: int):
    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerted, events, times = state.get if state.exists else (False, [], [])
        kept = list(zip(times, events))
        for batch in batches:
            if alerted:
                continue
            alerted, kept = needed([*kept, *zip(batch["at"].tolist(), batch["event_id"])], count, within)
            if alerted:
                yield pd.DataFrame({"customer_id": [key[0]], "event_ids": [[event for _, event in kept]]})
                kept = []
        state.update((alerted, [event for _, event in kept], [at for at, _ in kept]))
    return run


def start_unhappy_customer_alerts(spark: SparkSession, topic_location: str, model: StoredModel, alerts_root: str, checkpoint: str,
                                  reviews: int = 3, within: timedelta = timedelta(days=7), available_now: bool = False,
                                  **source) -> StreamingQuery:
    """Alert on a customer in the micro-batch that brings the last of ``reviews`` negative reviews with different event
    ids, the latest at most ``within`` after the earliest. No customer is alerted twice on one checkpoint."""
    offsets = starting_offsets_for(spark, checkpoint, source.pop("starting_offsets", "latest"), source.get("fmt", "parquet"))
    span = round(within / timedelta(microseconds=1))
    negative = (valid_enriched_stream(spark, topic_location, model, starting_offsets=offsets, **source)
                .where(F.col("sentiment_label") == "negative")
                .select("customer_id", "event_id", F.unix_micros("event_time").alias("at")))
    alerts = (negative.mapInPandas(_needed_only(reviews, span), "customer_id string, event_id string, at long")
              .groupBy("customer_id")
              .applyInPandasWithState(_alert_once(reviews, span), ALERT_SCHEMA, "alerted boolean, events array<string>, times array<long>",
                                      "append", GroupStateTimeout.NoTimeout))
    write = WriteBatches(alerts_root, checkpoint)

    def write_once_worked_out(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # alerts are few, and every look at them would go through the state again
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return start(alerts, checkpoint, write_once_worked_out, "append", available_now)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Every alert so far: customer_id and the ids of the reviews that caused it."""
    return storage.read_batches(spark, alerts_root, f"{ALERT_SCHEMA}, batch_id long").drop("batch_id")
