"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sensors", "readings", "api_posts", "sync_batches", "weather_bundles", "forecast_series", "farmers",
          "farmer_profiles", "harvests", "reading_updates", "graph_nodes", "graph_edges", "embeddings", "documents"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    left = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b):
            return False, f"first difference: {a} != {b}"
    return True, ""


def compare(spark_df, sql: str, sf_dir: str) -> tuple[bool, str]:
    con = duck(sf_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        return False, f"columns {spark_df.columns} != {names}"
    spark_rows = [tuple(r) for r in spark_df.collect()]
    return rows_equal(spark_rows, duck_rows)
