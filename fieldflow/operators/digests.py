"""Comparing two large tables by digests of key ranges.

A table is stored in parts of ``PART_KEYS`` consecutive keys, next to a digest of
every ``LEAF_KEYS`` keys. Digests are mergeable, so those of the parts follow from
them without reading rows. A comparison goes down this tree: parts that agree are
left out first, then key ranges inside the other parts, and only rows in ranges
that differ are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.sources.layout import cluster_for_write

PART_KEYS, LEAF_KEYS = 1_000_000, 64
DIGEST = ["rows", "total", "mixed"]


def _range(key: str, keys: int):
    return F.floor(F.col(key) / keys).cast("long")


def store_with_digests(rows: DataFrame, path: str, key: str) -> None:
    """Write ``rows`` to ``path``/rows and their digests to ``path``/digests.
    ``key`` is a whole number and never null.

    Rows are written in the order of their keys. Digests are made from the stored
    rows, where a key range lies in one place, so rows are shuffled only once."""
    ordered = rows.repartitionByRange(key).withColumn("part", _range(key, PART_KEYS)).sortWithinPartitions("part", key)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{path}/rows")
    placed = rows.sparkSession.read.schema(ordered.schema).parquet(f"{path}/rows")
    # A null does not change a row's hash, so which values are null is hashed too.
    value = F.xxhash64(*rows.columns, *[F.col(name).isNull() for name in rows.columns])
    leaves = placed.groupBy("part", _range(key, LEAF_KEYS).alias("leaf")).agg(
        F.count("*").alias("rows"), F.sum(value.cast("decimal(38,0)")).alias("total"), F.bit_xor(value).alias("mixed"))
    cluster_for_write(leaves, ["part"]).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("part").parquet(f"{path}/digests")


def differing_ranges(source: DataFrame, target: DataFrame) -> DataFrame:
    """``part`` and ``leaf`` of the key ranges whose digests differ or are on one side only."""
    def differ(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        # A range that agrees is there twice with equal values.
        both = left.select(*keys, *DIGEST).unionByName(right.select(*keys, *DIGEST))
        return both.groupBy(*keys, *DIGEST).count().filter("count = 1").select(*keys).distinct()

    def parts(leaves: DataFrame) -> DataFrame:
        return leaves.groupBy("part").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"),
                                          F.bit_xor("mixed").alias("mixed"))

    open_parts = differ(parts(source), parts(target), ["part"])
    return differ(source.join(open_parts, "part", "left_semi"), target.join(open_parts, "part", "left_semi"), ["part", "leaf"])


def find_differences(spark: SparkSession, source_path: str, target_path: str, key: str) -> DataFrame:
    """Rows of two tables stored by ``store_with_digests`` that differ: the key,
    ``difference`` (missing from the target, extra in it, or changed) and the
    names of the changed ``columns``. Equal values agree, as do two nulls and
    two NaNs."""
    ranges = differing_ranges(*(spark.read.parquet(f"{path}/digests") for path in (source_path, target_path)))

    def suspects(path: str) -> DataFrame:
        rows = spark.read.parquet(f"{path}/rows").withColumn("leaf", _range(key, LEAF_KEYS))
        return rows.join(ranges, ["part", "leaf"], "left_semi").drop("part", "leaf")

    source, target = suspects(source_path), suspects(target_path)
    names = [name for name in source.columns if name != key]
    left = source.select(key, F.struct(*source.columns).alias("before"))
    right = target.select(key, F.struct(*target.columns).alias("after"))
    pairs = left.join(right, key, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), F.lit(name)) for name in names]))
    difference = (F.when(F.col("after").isNull(), "missing").when(F.col("before").isNull(), "extra")
                   .when(F.size(changed) > 0, "changed"))
    return pairs.withColumn("difference", difference).filter("difference IS NOT NULL").select(
        key, "difference", F.when(F.col("difference") == "changed", changed)
                            .otherwise(F.array().cast("array<string>")).alias("columns"))
