"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "remote_responses", "tech_responses", "mart_fact", "mart_work", "mart_demographics", "mart_time",
    "mart_support",
)


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def normalized_rows(rows):
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(spark_result, duck_result, limit: int = 5):
    """Describe the first differences between two row lists, or return None when equal as multisets."""
    a, b = normalized_rows(spark_result), normalized_rows(duck_result)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
