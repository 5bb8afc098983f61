"""Keyed Parquet tables updated in place by key bucket.

Parquet has no MERGE. A keyed table is partitioned by a hash bucket of its
key; an upsert reads only the buckets its new rows touch, merges them and
overwrites those buckets with dynamic partition overwrite (the new files are
staged and swapped in when the job commits). Untouched buckets are never
read or rewritten, and a rerun with the same rows rewrites the same content.

The number of buckets is chosen when a table is first written and stored with
it, as a partition column, so later upserts find every key where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT, BUCKET = "key_buckets", "key_bucket"


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def bucket_count(table: DataFrame | None, spark: SparkSession, buckets: int | None = None) -> int:
    """Buckets of a stored table; a new one gets ``buckets``, or else as many
    as the session has shuffle partitions."""
    if table is not None:
        return table.select(COUNT).first()[0]
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_bucket(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    return rows.withColumn(COUNT, F.lit(count)).withColumn(
        BUCKET, F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int"))


def merge_into(path: str, new_rows: DataFrame, keys: Sequence[str],
               merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``new_rows`` into the keyed table at ``path`` with
    ``merge(current_rows_of_touched_buckets, new_rows)`` and return the
    whole table. ``buckets`` counts for a new table only."""
    spark = new_rows.sparkSession
    cols = new_rows.columns
    table = stored_table(spark, path)
    count = bucket_count(table, spark, buckets)
    merged = with_bucket(new_rows, keys, count)
    if table is not None:
        place = [*partition_by, BUCKET]
        touched = merged.select(*place).distinct()
        current = table.join(F.broadcast(touched), place, "left_semi").select(*cols)
        merged = with_bucket(merge(current, new_rows), keys, count)
    (merged.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *partition_by, BUCKET)
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by, COUNT, BUCKET).parquet(path))
    return spark.read.parquet(path).select(*cols)
