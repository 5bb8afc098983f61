"""Serving tables: materialised, keyed JSON snapshots with expiry.

They replace a per-request cache: a job publishes one row per key with its
payload, cache time, version, refresh interval and expiry; readers take
live rows and recompute only missing or expired keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["key", "payload", "cache_timestamp", "data_version", "refresh_interval_sec", "expires_at"]


def snapshot_rows(df: DataFrame, as_of: str, ttl: int, cache_time: Column | None = None) -> DataFrame:
    """Stamp ``(key, payload)`` rows with cache time (``as_of`` unless a
    per-row ``cache_time`` is given), version ``v<epoch seconds of as_of>``,
    refresh interval and expiry."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    cached = cache_time if cache_time is not None else as_of_ts
    return df.select(
        "key", "payload",
        cached.alias("cache_timestamp"),
        F.concat(F.lit("v"), F.unix_seconds(as_of_ts).cast("string")).alias("data_version"),
        F.lit(ttl).cast("int").alias("refresh_interval_sec"),
        F.timestamp_seconds(F.unix_seconds(cached) + F.lit(ttl)).alias("expires_at"),
    )



def write_snapshots(snapshot: DataFrame, path: str) -> DataFrame:
    """Write the snapshot table, replacing the previous keys, and read it back."""
    snapshot.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(path)
    return snapshot.sparkSession.read.parquet(path)


def live_rows(snapshot: DataFrame, as_of: str) -> DataFrame:
    return snapshot.filter(F.col("expires_at") > F.lit(as_of).cast("timestamp"))


def read_with_fallback(snapshot: DataFrame, source: DataFrame, key: str, as_of: str,
                       decode) -> DataFrame:
    """Live snapshot rows (origin ``cache``) plus source rows for keys that
    are missing or expired (origin ``source``). ``decode`` turns the
    snapshot ``payload`` column into the source's columns."""
    live = live_rows(snapshot, as_of)
    cached = decode(live).withColumn("origin", F.lit("cache"))
    fallback = (source.join(live.select(F.col("key").alias(key)), on=key, how="left_anti")
                      .withColumn("origin", F.lit("source")))
    return cached.unionByName(fallback.select(*cached.columns))


def freshness_report(snapshot: DataFrame, as_of: str) -> DataFrame:
    """Whole seconds of life left per key; ``out-of-sync`` under 20% of the
    refresh interval, ``partial`` under 60%, else ``full``."""
    remaining = (F.unix_seconds(F.col("expires_at")) - F.unix_seconds(F.lit(as_of).cast("timestamp"))).cast("long")
    interval = F.col("refresh_interval_sec").cast("double")
    status = (F.when(remaining < 0.2 * interval, F.lit("out-of-sync"))
              .when(remaining < 0.6 * interval, F.lit("partial"))
              .otherwise(F.lit("full")))
    return snapshot.select("key", remaining.alias("remaining_sec"), status.alias("status"))


def expire_snapshots(snapshot: DataFrame, as_of: str, prefix: str | None = None,
                     changed_keys: DataFrame | None = None) -> DataFrame:
    """Drop expired keys, keys starting with ``prefix`` (case-sensitive) and
    keys whose source data changed."""
    out = live_rows(snapshot, as_of)
    if prefix:
        out = out.filter(~F.col("key").startswith(prefix))
    if changed_keys is not None:
        out = out.join(changed_keys.select("key").distinct(), on="key", how="left_anti")
    return out
