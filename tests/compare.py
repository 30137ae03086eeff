"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["corpus_lines", "review_rows", "raw_messages", "enriched_docs", "model_versions", "hash_weights",
          "documents", "labels", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def json_map(text):
    """A DuckDB metadata JSON object as the map Spark decodes it into."""
    if text is None:
        return None
    obj = json.loads(text)
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":"))) for k, x in obj.items()}


def rows_of_spark(df, map_json_cols=()):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, map_json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        r = list(r)
        for i, c in enumerate(cols):
            if c in map_json_cols:
                r[i] = json_map(r[i])
        out.append(tuple(norm(x) for x in r))
    return sorted(out, key=repr)


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
