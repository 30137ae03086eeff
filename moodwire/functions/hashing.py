"""Seeded, key-derived pseudo-random values.

Every draw is a pure function of (purpose, seed, key), so a recomputed task (after an
executor loss, or a replayed micro-batch) gives exactly the same value, whatever the
partitioning. The same hash is easy to restate in SQL engines: the first 8 hex digits of
an MD5 as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u0001"


def _material(purpose: str, seed: int | str, keys: list[Column]) -> Column:
    parts = [F.lit(purpose), F.lit(str(seed))] + [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    return F.concat_ws(_SEP, *parts)


def draw(purpose: str, seed: int | str, *keys: Column) -> Column:
    """A pseudo-random non-negative long below 2**32 for (purpose, seed, keys)."""
    return F.conv(F.substring(F.md5(_material(purpose, seed, list(keys))), 1, 8), 16, 10).cast("long")


def draw64(purpose: str, seed: int | str, *keys: Column) -> Column:
    """A pseudo-random signed 64-bit value for (purpose, seed, keys); used to rank rows."""
    return F.xxhash64(F.lit(purpose), F.lit(str(seed)), *keys)


def keyed_uuid(purpose: str, seed: int | str, *keys: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex, version 3 layout) derived from the keys."""
    h = F.md5(_material(purpose, seed, list(keys)))
    variant = F.substring(F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8))), -1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
