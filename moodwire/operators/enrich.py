"""Enrichment: append the four prediction fields to every event."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions import scoring as S
from moodwire.model.stored import StoredModel, score

ENRICHED_FIELDS = ["event_id", "customer_id", "text", "channel", "timestamp_utc", "metadata",
                   "sentiment_label", "sentiment_score", "confidence", "model_version"]


def enrich_events(events: DataFrame, model: StoredModel, keep_p_pos: bool = False) -> DataFrame:
    """Keep every column and append label, score, confidence and version; one row out per row in.

    Null text is scored as the empty string (the intercept alone), so it never fails.
    """
    return score(events, model, "text", keep_p_pos=keep_p_pos)


def with_fallback(df: DataFrame, p_pos_col: str, version: str,
                  pos_threshold: float = S.DEFAULT_POS_THRESHOLD,
                  neg_threshold: float = S.DEFAULT_NEG_THRESHOLD) -> DataFrame:
    """Prediction fields from a probability column; a null or NaN probability (a failed
    scoring) gives (neutral, 0, 0.0, error) to that row only."""
    return df.withColumns(S.prediction_columns(F.col(p_pos_col), version, pos_threshold, neg_threshold))


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so Python workers need not have
    it installed (only pandas and pyarrow)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["moodwire"])


# A scorer takes a pandas frame of requests (text, event_id, customer_id) and returns one
# p_pos per row; NaN or an exception marks failed rows.
Scorer = Callable[[pd.DataFrame], pd.Series]


# Errors that say the service was not reached, as opposed to a refused request.
OUTAGE = (ConnectionError, TimeoutError)


class RequestScoring:
    """Calls an outside scorer so that a refused row costs only itself and an outage only a few calls.

    A failed request is halved until the refused rows stand alone, about log(n) calls for each.
    After ``give_up_after`` calls in a row that did not reach the service, rows are sent alone: if one
    gets through, others made those calls hang, and scoring goes on. After as many single rows in a row have failed too, the
    rest of the batch fails without being sent. The next batch tries again.
    """

    def __init__(self, scorer: Scorer, timeout_s: float | None, give_up_after: int, outage: tuple[type[Exception], ...] = OUTAGE):
        self.scorer, self.timeout_s, self.give_up_after, self.outage = scorer, timeout_s, give_up_after, outage
        self.pool: ThreadPoolExecutor | None = None

    def send(self, request: pd.DataFrame) -> list[float]:
        """One call, given up after ``timeout_s`` and 10 ms for each row."""
        if not self.timeout_s:
            answer = self.scorer(request)
        else:
            self.pool = self.pool or ThreadPoolExecutor(max_workers=1)
            try:
                answer = self.pool.submit(self.scorer, request).result(timeout=self.timeout_s + 0.01 * len(request))
            except TimeoutError:
                self.close()  # a hung call keeps its thread; later calls get a fresh one
                raise
        answer = [float("nan") if p is None else float(p) for p in answer]
        if len(answer) != len(request):
            raise ValueError(f"{len(answer)} answers to {len(request)} requests")
        return answer

    def score(self, requests: pd.DataFrame) -> list[float]:
        """One probability per row; NaN where scoring failed."""
        found, parts = [float("nan")] * len(requests), deque([(0, len(requests))] if len(requests) else [])
        unreached = 0
        while parts and unreached < 2 * self.give_up_after:
            start, end = parts.popleft()
            if unreached >= self.give_up_after and end - start > 1:
                parts.append((start + 1, end))
                end = start + 1
            try:
                found[start:end] = self.send(requests.iloc[start:end])
                unreached = 0
            except Exception as error:
                unreached = unreached + 1 if isinstance(error, self.outage) else 0
                if end - start > 1:
                    middle = (start + end) // 2
                    parts += [(start, middle), (middle, end)]
        return found

    def close(self) -> None:
        if self.pool:
            self.pool.shutdown(wait=False, cancel_futures=True)
            self.pool = None


def enrich_with_external_scorer(events: DataFrame, open_scorer: Callable[[], Scorer], version: str,
                                pos_threshold: float = S.DEFAULT_POS_THRESHOLD,
                                neg_threshold: float = S.DEFAULT_NEG_THRESHOLD,
                                close: Callable[[Scorer], None] | None = None,
                                timeout_s: float | None = 5.0, give_up_after: int = 3,
                                outage: tuple[type[Exception], ...] = OUTAGE) -> DataFrame:
    """Score events with a caller-supplied outside scorer, run on the executors.

    ``open_scorer`` is called once per task (one connection per task); each Arrow batch of
    (text, event_id, customer_id) is sent in one call, null texts as empty ones. Rows that the scorer refuses take the
    neutral error fallback and all others keep their predictions (see ``RequestScoring``).
    ``outage`` names the errors that a client raises when it can't reach the service.
    """
    _ship_by_value()
    schema = T.StructType(events.schema.fields + [T.StructField("__mw_p", T.DoubleType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = open_scorer()
        scoring = RequestScoring(scorer, timeout_s, give_up_after, outage)
        try:
            for pdf in batches:
                requests = pdf[["text", "event_id", "customer_id"]].fillna({"text": ""})
                yield pdf.assign(__mw_p=pd.Series(scoring.score(requests), index=pdf.index, dtype="float64"))
        finally:
            scoring.close()
            if close is not None:
                close(scorer)

    out = events.mapInPandas(run, schema)
    return with_fallback(out, "__mw_p", version, pos_threshold, neg_threshold).drop("__mw_p")
