"""Equi-joins that denormalise, nest and look up.

Dimension sides (sensors, profiles) are reduced to one row per key before
the join, so a repeated dimension key never multiplies fact rows. Joins are
left to the planner: with AQE on, a dimension that turns out small at run
time becomes a broadcast hash join, and a large one stays a sort-merge
join with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Runs as a hash aggregate with ``max_by`` (partial aggregation before the
    shuffle), so a hot key costs one small partial state per task. Fields
    are never mixed across rows.
    """
    value_cols = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_row.*", *([count_as] if count_as else []))
    return out


def denormalize(facts: DataFrame, dims: DataFrame, on: str,
                nest: Mapping[str, Sequence[str]] | None = None,
                how: str = "inner") -> DataFrame:
    """Join facts to a dimension that has one row per ``on``; ``nest`` maps
    a struct name to the dimension columns gathered into it."""
    d = dims
    for name, cols in (nest or {}).items():
        d = d.withColumn(name, F.struct(*[F.col(c) for c in cols])).drop(*cols)
    return facts.join(d, on=on, how=how)


def denormalize_keep_orphans(facts: DataFrame, dims: DataFrame, on: str,
                             defaults: Mapping[str, Column] | None = None,
                             matched_as: str = "matched") -> DataFrame:
    """Left join; unmatched rows get the ``defaults`` and ``matched`` false."""
    marked = dims.withColumn("_hit", F.lit(True))
    out = facts.join(marked, on=on, how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.when(hit, F.col(name)).otherwise(value))
    return out.withColumn(matched_as, hit).drop("_hit")


def find_orphans(facts: DataFrame, dims: DataFrame, on: str) -> DataFrame:
    """Fact rows whose key has no dimension row (anti join)."""
    return facts.join(dims.select(on), on=on, how="left_anti")


def embed_one(parent: DataFrame, child: DataFrame, on: str, name: str,
              fields: Sequence[str], sort_by: Sequence[Column] | None = None) -> DataFrame:
    """Nest each parent's child rows as an array named ``name``.

    One element normally, empty when there is none. Children are grouped
    first (partial aggregation), then left-joined, so every parent stays.
    """
    return embed_many(parent, child, on, name, fields, sort_by=sort_by)


def embed_many(parent: DataFrame, child: DataFrame, on: str, name: str,
               fields: Sequence[str], sort_by: Sequence[Column] | None = None,
               totals: Mapping[str, Column] | None = None) -> DataFrame:
    """1:N nesting: children as a sorted array plus totals; no children
    gives ``[]`` and zero totals.

    The array is sorted with ``sort_array`` on the collected structs, which
    orders by the fields in declaration order with nulls first.
    """
    elem = F.struct(*[F.col(c) for c in fields])
    aggs = [F.sort_array(F.collect_list(elem)).alias(name)]
    for tname, expr in (totals or {}).items():
        aggs.append(expr.alias(tname))
    grouped = child.groupBy(on).agg(*aggs)
    out = parent.join(grouped, on=on, how="left")
    empty = F.array().cast(grouped.schema[name].dataType)
    out = out.withColumn(name, F.coalesce(F.col(name), empty))
    for tname in (totals or {}):
        out = out.withColumn(tname, F.coalesce(F.col(tname), F.lit(0).cast(grouped.schema[tname].dataType)))
    return out


def lookup_by_keys(table: DataFrame, keys: DataFrame, on: str, key_col: str,
                   order: Sequence[str]) -> DataFrame:
    """One row per requested key with a ``found`` flag; a key with several
    table rows takes the latest by ``order``. The table is pruned to the
    requested keys with a semi join before it is reduced."""
    wanted = keys.select(F.col(key_col).alias(on)).distinct()
    pruned = table.join(wanted, on=on, how="left_semi")
    best = latest_per_key(pruned, [on], order).withColumn("found", F.lit(True))
    out = wanted.join(best, on=on, how="left")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def array_average(items: str, value: Callable[[Column], Column]) -> Column:
    """Mean of ``value`` over the elements of an array column (callers decide
    how missing values count); null for an empty array."""
    total = F.aggregate(items, F.lit(0.0), lambda sum_so_far, item: sum_so_far + value(item))
    return F.try_divide(total, F.size(items))



__all__ = [
    "latest_per_key", "denormalize", "denormalize_keep_orphans", "find_orphans",
    "embed_one", "embed_many", "lookup_by_keys", "array_average",
]
