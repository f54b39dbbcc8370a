"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["social_posts", "post_messages", "model_replies", "run_events", "brand_master",
          "brand_feed", "platform_master", "platform_feed", "documents"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _shape(v):
    """The row with every float blanked, used to pair rows that differ only in rounding."""
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return None if isinstance(v, float) else v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-8, abs_tol=1e-12)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5):
    """Multiset difference; floats (already rounded to 9 digits) pair within 2e-8 relative."""
    a = Counter(norm(r) for r in spark_rows)
    b = Counter(norm(tuple(r)) for r in duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    pending = {}
    for r in only_duck:
        pending.setdefault(_shape(r), []).append(r)
    unmatched = []
    for r in only_spark:
        cands = pending.get(_shape(r), [])
        hit = next((i for i, c in enumerate(cands) if _close(r, c)), None)
        if hit is None:
            unmatched.append(r)
        else:
            cands.pop(hit)
    rest = [r for rows in pending.values() for r in rows]
    return unmatched[:limit], rest[:limit]


def compare(df, sql: str, base_dir: str):
    rows = df.collect()
    con = duck(base_dir)
    drows = con.execute(sql).fetchall()
    return len(rows), len(drows), diff(rows, drows)
