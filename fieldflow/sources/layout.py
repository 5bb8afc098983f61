"""Row layout before writes and CPU-heavy stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Spark decides at run time how many tasks write: small partition values
    share one, and a hot value is split into tasks of the advisory size, so
    the number of writers follows the data.
    """
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols)


def deal_out(df: DataFrame, key: str, shares: int = 8) -> DataFrame:
    """Deal rows out by ``key``, into ``shares`` partitions per input partition.

    For keys of which few repeat. Grouping them alone keeps a table of all keys
    of an input partition in memory before the shuffle, which spares nothing
    here. Dealt out first, what a task holds does not grow with the table.
    """
    return df.repartition(shares * df.rdd.getNumPartitions(), key)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for a table in which few keys repeat."""
    return deal_out(df, key).dropDuplicates([key])


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a single large file, say) before CPU-heavy row-local work such as
    JSON parsing. Inputs that are already split are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
