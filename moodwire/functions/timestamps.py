"""Event-time parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An accepted event time: date, 'T' or one space, HH:MM, optional :SS with an optional
# 1-6 digit fraction, then an optional Z or +HH:MM / -HH:MM offset (none means UTC).
ISO_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?\z"

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_event_time(s: Column) -> Column:
    """The instant an ISO-8601 event time names, or null when it is malformed or impossible.

    The shape is checked with a regex first, then the parts are rebuilt into one canonical
    form and parsed strictly, so dates such as 2026-02-30 or hour 24 give null.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_EVENT_TIME, i)

    seconds = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    fraction = F.rpad(part(4), 6, "0")
    offset = F.when(part(5).isin("", "Z"), F.lit("+00:00")).otherwise(part(5))
    canonical = F.concat(part(1), F.lit("T"), part(2), F.lit(":"), seconds, F.lit("."), fraction, offset)
    return F.when(s.rlike(ISO_EVENT_TIME), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def iso_utc(ts: Column) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` whatever the session time zone."""
    second = F.floor(F.unix_micros(ts) / 1_000_000)

    def digits(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    clock = [digits(F.pmod(F.floor(second / unit), F.lit(most)), 2) for unit, most in ((3600, 24), (60, 60), (1, 60))]
    fraction = digits(F.pmod(F.unix_micros(ts), F.lit(1_000_000)), 6)
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), F.concat_ws(":", *clock), F.lit("."), fraction, F.lit("+00:00"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant starting the UTC clock hour that holds ``ts``, whatever the session time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000).cast("long"))
