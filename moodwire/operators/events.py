"""Review intake (clean, fill, build) and the JSON wire format of review events."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from moodwire.functions.hashing import draw, keyed_uuid
from moodwire.functions.text import strip_ws
from moodwire.functions.timestamps import iso_utc

# The six fields of a raw review event, all nullable, as the stream decodes them.
RAW_EVENT_SCHEMA = StructType([
    StructField("event_id", StringType(), True),
    StructField("customer_id", StringType(), True),
    StructField("text", StringType(), True),
    StructField("channel", StringType(), True),
    StructField("timestamp_utc", StringType(), True),
    StructField("metadata", MapType(StringType(), StringType(), True), True),
])
RAW_EVENT_FIELDS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# JSON as the standard defines it: no single-quoted strings, no bare NaN or Infinity.
MARK = "_end_of_message"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Channels a review lacking one may be given (social is documented but never drawn).
FILL_CHANNELS = ("app", "web", "email", "callcenter")
DEFAULT_SOURCE = "amazon_reviews_stream"


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def clean_review_text(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Strip the text (Python ``strip()`` white space) and drop rows with no text left."""
    t = strip_ws(F.col(text_col))
    return reviews.withColumn(text_col, t).where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))


def fill_customer_id(reviews: DataFrame, key: str = "row_id", seed: int = 0, col: str = "customer_id",
                     flag: str | None = None) -> DataFrame:
    """Give a null or empty customer id a seeded stand-in ``C001``..``C999`` drawn from the row key.

    Only null and the empty string are filled; white space and any case pass unchanged.
    """
    c = F.col(col)
    stand_in = F.format_string("C%03d", (F.pmod(draw("customer_id", seed, F.col(key)), F.lit(999)) + 1).cast("int"))
    out = reviews
    if flag:
        out = out.withColumn(flag, _missing(c))
    return out.withColumn(col, F.when(_missing(c), stand_in).otherwise(c))


def fill_channel(reviews: DataFrame, key: str = "row_id", seed: int = 0, col: str = "channel",
                 flag: str | None = None) -> DataFrame:
    """Give a null or empty channel a seeded stand-in from app, web, email, callcenter.

    Unknown, other-case and padded channels pass unchanged.
    """
    c = F.col(col)
    choices = F.array(*[F.lit(x) for x in FILL_CHANNELS])
    pick = F.element_at(choices, (F.pmod(draw("channel", seed, F.col(key)), F.lit(len(FILL_CHANNELS))) + 1).cast("int"))
    out = reviews
    if flag:
        out = out.withColumn(flag, _missing(c))
    return out.withColumn(col, F.when(_missing(c), pick).otherwise(c))


def build_events(reviews: DataFrame, key: str = "row_id", run_id: str | None = None,
                 source: str = DEFAULT_SOURCE, built_at: datetime | Column | None = None) -> DataFrame:
    """Wrap cleaned, filled reviews into the six-field raw event; other columns are dropped.

    ``event_id`` is a UUID-shaped id derived from (run_id, key): unique per review within a
    run, and identical if a task is recomputed. ``timestamp_utc`` is ``built_at`` (default: the
    time the plan was built) in ISO-8601 with offset +00:00. ``metadata`` is {source: source}.
    """
    run = run_id or uuid.uuid4().hex
    if built_at is None:
        built_at = datetime.now(timezone.utc)
    ts = built_at if isinstance(built_at, Column) else F.lit(built_at).cast("timestamp")
    return reviews.select(
        keyed_uuid("event", run, F.col(key)).alias("event_id"),
        F.col("customer_id").cast("string"),
        F.col("text").cast("string"),
        F.col("channel").cast("string"),
        iso_utc(ts).alias("timestamp_utc"),
        F.create_map(F.lit("source"), F.lit(source)).alias("metadata"),
    )


def encode_json(df: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One JSON object text per row in ``value`` (null fields omitted), plus the ``keep`` columns."""
    fields = fields or [c for c in df.columns if c not in (keep or [])]
    return df.select(*(keep or []), F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"))


def decode_events(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                  schema: StructType = RAW_EVENT_SCHEMA) -> DataFrame:
    """Decode message bytes into the fields of ``schema``, by default the six of a raw event.

    A null, empty, non-UTF-8, non-JSON or non-object message keeps its row with all fields
    null. Members match by exact name; non-string values become their JSON text; a metadata
    member that is not an object is null without affecting the other fields.
    """
    text = F.col(value_col).cast("string")
    # Parsed as the first of two array members, the second an object with a mark. Anything after the
    # message's own object changes their number, hides the mark or makes the array invalid.
    marked = StructType([*schema.fields, StructField(MARK, StringType())])
    members = F.when(F.is_valid_utf8(text), F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":"1"}}]')), ArrayType(marked), STRICT_JSON))
    keep = [c for c in messages.columns if c != value_col] if keep is None else keep
    # The one-element inline parses each message exactly once: the optimizer cannot push a
    # later filter on the decoded fields below a generator and re-inline the parse into it.
    def whole(m: Column) -> Column:
        event = F.get(m, F.lit(0))
        fields = F.struct(*(event[f].alias(f) for f in schema.names))
        return F.when((F.size(m) == 2) & event.isNotNull() & F.get(m, F.lit(1))[MARK].isNotNull(), fields)

    return messages.select(*keep, F.inline(F.transform(F.array(members), whole)))
