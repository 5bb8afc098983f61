"""Ordering, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_rows(df: DataFrame, order: Sequence[Column], limit: int, rank_as: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps
    only its best ``limit`` rows, so nothing large is sorted or collected.
    The rank is then numbered over those few rows.
    """
    head = df.orderBy(*order).limit(limit)
    return head.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_rows(df: DataFrame, ts: str, since=None, limit: int = 50, cap: int = 1000,
                tie: str | None = None) -> DataFrame:
    """Newest first by ``ts`` (then ``tie`` descending) since a time; the
    limit is clamped to ``cap``."""
    if since is not None:
        df = df.filter(F.col(ts) >= F.lit(since).cast("timestamp"))
    order = [F.col(ts).desc()] + ([F.col(tie).desc()] if tie else [])
    return top_rows(df, order, max(0, min(limit, cap)))


def latest_record(df: DataFrame, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The most recent row, overall or per key, by the ``order`` tuple."""
    cols = [c for c in df.columns if c not in by]
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    if by:
        return df.groupBy(*by).agg(best).select(*by, "_row.*")
    return df.agg(best).filter(F.col("_row").isNotNull()).select("_row.*")


def last_periods(rollup: DataFrame, period: str, n: int, by: Sequence[str] = (),
                 rank_as: str = "rank") -> DataFrame:
    """Latest ``n`` periods that have rows, newest first (rank 1), overall or
    per series. Per series it plans as a window with a group limit."""
    if not by:
        return top_rows(rollup, [F.col(period).desc()], n, rank_as)
    w = Window.partitionBy(*by).orderBy(F.col(period).desc())
    return rollup.withColumn(rank_as, F.row_number().over(w).cast("int")).filter(F.col(rank_as) <= n)


def preview(df: DataFrame, key: Sequence[Column], n: int, position_as: str = "position",
            total_as: str = "total") -> DataFrame:
    """First ``n`` rows in key order with the table's total row count on each."""
    head = top_rows(df, key, n, position_as)
    total = df.agg(F.count(F.lit(1)).alias(total_as))
    return head.crossJoin(F.broadcast(total))
