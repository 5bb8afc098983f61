"""Validation and data-quality operators.

Rules become columns: each rule is a boolean or an error-text expression,
and a row's errors are gathered with ``array_compact`` in rule order, so a
whole table is validated in one pass with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.numbers import present


def collect_errors(checks: Sequence[Column]) -> Column:
    """Array of the non-null error texts, in the order given."""
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")



def flag_quality(df: DataFrame, battery: str = "battery_v", temp: str = "temp_c",
                 measures: Sequence[str] = ("soil_moisture", "temp_c", "battery_v"),
                 low_battery: float = 3.5, temp_range: tuple[float, float] = (-5.0, 50.0)) -> DataFrame:
    """Keep every row; add never-null low-battery, temperature-outlier,
    missing-value and validity flags. Thresholds are parameters."""
    lo, hi = temp_range
    t = F.col(temp)
    low = F.coalesce(F.col(battery) < low_battery, F.lit(False)) & ~F.coalesce(F.isnan(F.col(battery)), F.lit(False))
    outlier = F.coalesce(F.isnan(t) | (t < lo) | (t > hi), F.lit(False))
    missing = F.lit(False)
    for m in measures:
        missing = missing | ~present(F.col(m))
    return (df.withColumn("low_battery", low)
              .withColumn("temp_outlier", outlier)
              .withColumn("missing_value", missing)
              .withColumn("valid", ~F.col("missing_value") & ~F.col("temp_outlier")))


def audit_table(df: DataFrame, checks: Mapping[str, Column], extra: Mapping[str, Column] | None = None,
                name_col: str = "check", value_col: str = "violations") -> DataFrame:
    """One row per check with its violation count, from a single aggregate.

    ``checks`` maps a check name to a per-row violation condition;
    ``extra`` maps names to ready aggregate expressions (row counts,
    distinct counts). The one-row result is unpivoted to (check, count).
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name) for name, cond in checks.items()]
    aggs += [expr.cast("long").alias(name) for name, expr in (extra or {}).items()]
    wide = df.agg(*aggs)
    names = list((extra or {}).keys()) + list(checks.keys())
    long = wide.unpivot([], [F.col(n) for n in names], name_col, value_col)
    return long.select(name_col, F.col(value_col).cast("long").alias(value_col))


def completeness_status(df: DataFrame, metrics: Sequence[str], by: Sequence[str],
                        spine: DataFrame | None = None) -> DataFrame:
    """``full`` when no metric is null, ``partial`` when some row has a null
    metric and ``out-of-sync`` when a group has no rows. ``spine`` lists
    every group that should exist (for example every calendar day)."""
    any_null = F.lit(False)
    for m in metrics:
        any_null = any_null | F.col(m).isNull()
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(any_null).alias("null_metrics"))
    if spine is not None:
        stats = spine.join(stats, on=list(by), how="left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_metrics"), F.lit(0)).cast("long")
    status = (F.when(rows == 0, F.lit("out-of-sync"))
              .when(nulls > 0, F.lit("partial"))
              .otherwise(F.lit("full")))
    return stats.select(*by, rows.alias("rows"), nulls.alias("null_metrics"), status.alias("status"))


def gate_batches(batches: DataFrame, items: str, item_ok: Callable[[Column], Column],
                 reasons: Sequence[Column]) -> DataFrame:
    """Accept or reject whole batches.

    ``batches`` has one row per batch with its items in the array ``items``.
    ``reasons`` are text-or-null expressions over the batch row plus
    ``bad_items``, the number of items that fail ``item_ok``. A batch is
    accepted when no reason applies. Items are judged inside their array, so
    nothing is shuffled.
    """
    bad = F.filter(items, lambda item: ~F.coalesce(item_ok(item), F.lit(False)))
    judged = batches.withColumn("bad_items", F.coalesce(F.size(bad), F.lit(0)))
    return (judged.withColumn("reasons", collect_errors(list(reasons)))
                  .withColumn("accepted", F.size(F.col("reasons")) == 0))
